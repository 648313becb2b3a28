"""A ledger of quality rules: measure once, decide many times.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule. A policy is a set of rules that reject, so a new version
of it, or an ablation, only compares bits and never reads the texts again.

Words are runs of characters other than ASCII white space. Two 5-word windows are
equal when their 64-bit hashes are.

Odd input: a null text has no words, measures zero everywhere and fails the rule on
few words. Repeated rows are judged one by one. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Each rule's name and the condition that fails it. A rule's bit is its position; append only.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "shouting": "2 * n_shouted > n_words",
    "word_length": "word_chars > 12 * n_words OR 2 * word_chars < 5 * n_words",
}

#: Rules that reject, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "strict": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_words() -> Column:
    """Words inside windows found more than once, from the sorted starts of these windows."""
    return F.expr(f"""coalesce({WINDOW} + aggregate(
        zip_with(slice(starts, 1, size(starts) - 1), slice(starts, 2, size(starts) - 1),
                 (a, b) -> least(b - a, {WINDOW})), 0, (t, x) -> t + x), 0)""")


def measured(documents: DataFrame) -> DataFrame:
    """The counts that the rules look at, one row per document.

    They leave through a one-element explode, so that filters on them stay above it and
    never repeat the measuring for each word.
    """
    window = ", ".join(f"get(words, i + {k})" for k in range(WINDOW))
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr(f"""CASE WHEN size(words) > {WINDOW}
                    THEN transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window})) END""").alias("windows"))
        .withColumn("placed", F.expr("""CASE WHEN size(array_distinct(windows)) < size(windows)
                    THEN array_sort(transform(windows, (h, i) -> struct(h, i))) END"""))
        .withColumn("starts", F.expr("""array_sort(transform(filter(placed, (e, k) ->
                    e.h <=> get(placed, k - 1).h OR e.h <=> get(placed, k + 1).h), e -> e.i))"""))
        .withColumn("n_repeat_words", _repeated_words().cast("long"))
        .drop("windows", "placed", "starts")
        .select(F.explode(F.array(F.struct("*"))).alias("m")).select("m.*"))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements of each document and ``failures``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())]
    return measured(documents).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many it alone rejects."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    return (counts.select("failed", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document of the corpus by the strict policy."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("strict").alias("kept"), "failures")
