"""Sample a corpus so that its tokens follow target shares by source, language and topic.

Iterative proportional fitting rakes the tokens of each (source, language, topic) cell
until the sums by source, by language and by topic all meet their targets, without
taking more of a cell than there is. A cell's rate is then the probability with
which each of its documents is drawn.

The caller names target shares, such as 30 % from one source. The other categories share what
is left, flattened: each gets a part by its token count to a power below one, so a source
that holds a third of the corpus no longer does. A target may ask for more than there is;
then all of it is drawn, and a warning names the margin and how far it is off. Every category
has its own target, however many there are: the table of cells stays in Spark, and each
round of the fit is a grouped sum and a join per margin. A small table, with all but the
``CATEGORIES`` largest categories of each margin merged, is fitted first to start from, so
that few rounds are left for the full one. Sums cover all documents.

Unless the caller names a column for it, the topic of a text is the sign pattern of its summed word hashes, one of eight: texts
that share much of their vocabulary tend to share it.

Odd input: null sources and languages are a category of their own. A null or empty
text has no tokens and is drawn at its cell's rate. The draw depends on the doc_id
and the text's measures only, so repeated rows are drawn together and a repeated task
draws the same rows. An empty table gives an empty result.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from opslake.llm.words import word_hashes
from opslake.sources.scratch import stored

SHARE, CATEGORIES, TOPIC_BITS = 0.5, 50, 3
#: How strongly each margin keeps its present shape: 1 keeps it, 0 makes all categories equal.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
OTHER = "(other)"


@F.pandas_udf(StructType().add("n_tokens", LongType()).add("topic", StringType()))
def measured(texts: pd.Series) -> pd.DataFrame:
    """Number of words and topic of each text."""
    sizes, topics = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for row, words, offsets in word_hashes(pa.array(texts, pa.string(), from_pandas=True), lower=True):
        rows = slice(row, row + len(offsets) - 1)
        sizes[rows] = np.diff(offsets)
        for bit in range(TOPIC_BITS):
            ones = np.append(0, np.cumsum((words >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
            topics[rows] |= (2 * np.diff(ones[offsets]) > sizes[rows]).astype(np.int64) << bit
    return pd.DataFrame({"n_tokens": sizes, "topic": topics.astype(str)})


def fitted_rates(tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], share: float,
                 rounds: int = 200) -> np.ndarray:
    """The part of each cell to draw.

    ``margins`` give each cell's category per margin, ``targets`` each category's share
    of the drawn tokens.
    """
    wanted, drawn = share * tokens.sum(), share * tokens.astype(float)
    for _ in range(rounds):
        before = drawn
        for margin, target in zip(margins, targets, strict=True):
            have = np.bincount(margin, drawn, len(target))
            drawn = np.minimum(tokens, drawn * (target * wanted / np.maximum(have, 1e-9))[margin])
        if np.abs(drawn - before).sum() < 1e-6 * wanted:
            break
    return np.where(tokens > 0, drawn / np.maximum(tokens, 1), share)


def target_weights(sizes: DataFrame, margin: str, wanted: Mapping[str, float]) -> DataFrame:
    """``sizes`` (the margin, n_tokens) with each category's ``weight`` among the drawn tokens.

    Categories that ``wanted`` names get that share, the others the rest by their flattened sizes.
    """
    rest = 1 - sum(wanted.values())
    if min([rest + 1e-9, *wanted.values()]) < 0:
        raise ValueError(f"target shares by {margin} lie between 0 and 1 and add up to 1 at most")
    named = F.col(margin).isin(list(wanted))
    flat = F.pow("n_tokens", F.lit(POWERS[margin]))
    whole = sizes.where(~named).agg(F.sum(flat)).head()[0] or 1.0
    weight = flat * (max(rest, 0.0) / whole)
    for category, part in wanted.items():
        weight = F.when(F.col(margin) == category, float(part)).otherwise(weight)
    return sizes.select(margin, weight.alias("weight"))


def cell_rates(cells: DataFrame, share: float = SHARE, rounds: int = 200,
               targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """``cells`` (source, lang, topic, n_tokens) with the ``probability`` to draw each one's documents.

    ``targets`` gives shares of the drawn tokens by margin and category, as in
    ``{"source": {"web": 0.3}}``.
    """
    targets = targets or {}
    if unknown := set(targets) - set(POWERS):
        raise ValueError(f"no such margin: {', '.join(sorted(unknown))}")
    wanted = share * (cells.agg(F.sum("n_tokens")).head()[0] or 0)
    fitted, largest = cells, {}
    for name in POWERS:
        sizes = cells.groupBy(name).agg(F.sum("n_tokens").alias("n_tokens"))
        sizes = stored(target_weights(stored(sizes), name, targets.get(name, {})))
        whole = sizes.agg(F.sum("weight")).head()[0] or 1.0
        largest[name] = {r[0]: r[1] / whole for r in sizes.orderBy(F.desc("weight"), name).limit(CATEGORIES).collect()}
        fitted = fitted.join(sizes.select(name, (F.col("weight") * (wanted / whole)).alias(f"{name}_target")), name)
    fitted = stored(_first_fit(fitted, largest, share))
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("drawn"))
        for name in POWERS:
            have = fitted.groupBy(name).agg(F.greatest(F.sum("drawn"), F.lit(1e-9)).alias("have"))
            raked = F.least(F.col("n_tokens"), F.col("drawn") * F.col(f"{name}_target") / F.col("have"))
            fitted = stored(fitted.join(have, name).withColumn("drawn", raked).drop("have"))
        if (fitted.agg(F.sum(F.abs(F.col("drawn") - F.col("before")))).head()[0] or 0) <= 1e-6 * wanted:
            break
    for name in POWERS:
        off = fitted.groupBy(name).agg(F.abs(F.sum("drawn") - F.first(f"{name}_target")).alias("off")).agg(F.max("off")).head()[0] or 0
        if off > 0.01 * wanted:
            warnings.warn(f"a target share by {name} is missed by {off / wanted:.1%} of the drawn tokens", stacklevel=2)
    return fitted.select(*POWERS, F.when(F.col("n_tokens") > 0, F.col("drawn") / F.col("n_tokens")).otherwise(share)
                         .alias("probability"))


def _first_fit(cells: DataFrame, largest: dict[str, dict[str, float]], share: float) -> DataFrame:
    """``cells`` with the tokens ``drawn`` of each when only the ``largest`` categories, given with their targets, are apart."""
    merged = {m: F.when(F.col(m).isin(list(names)), F.col(m)).otherwise(OTHER).alias(f"in_{m}") for m, names in largest.items()}
    table = cells.groupBy(*merged.values()).agg(F.sum("n_tokens").alias("n")).toPandas()
    margins, targets = [], []
    for name, shares in largest.items():
        margin, names = pd.factorize(table[f"in_{name}"])
        margins.append(margin)
        targets.append(np.array([shares.get(n, max(0.0, 1 - sum(shares.values()))) for n in names]))
    table["rate"] = fitted_rates(table["n"].to_numpy(), margins, targets, share, 10_000) if len(table) else 0.0
    keys = [f"in_{m}" for m in largest]
    rates = cells.sparkSession.createDataFrame(list(table[[*keys, "rate"]].itertuples(index=False, name=None)),
                                               ", ".join(f"{k} string" for k in keys) + ", rate double")
    return (cells.select("*", *merged.values()).join(F.broadcast(rates), keys)
            .withColumn("drawn", F.col("n_tokens") * F.col("rate")).drop(*keys, "rate"))


def drawn_documents(documents: DataFrame, share: float = SHARE, targets: Mapping[str, Mapping[str, float]] | None = None,
                    topic: str | None = None) -> DataFrame:
    """Every document as ``doc`` (all its columns) with n_tokens, topic, probability and whether it is drawn.

    ``targets`` are shares by margin and category, as in ``cell_rates``. ``topic`` names a column
    that holds the documents' topics.
    """
    named = documents.select(F.struct("*").alias("doc"), measured("text").alias("m"))
    if topic:
        known: Column = F.coalesce(F.col("doc").getField(topic).cast("string"), F.lit("(none)"))
        named = named.withColumn("m", F.col("m").withField("topic", known))
    margin = {"source": F.coalesce("doc.source", F.lit("(none)")), "lang": F.coalesce("doc.lang", F.lit("(none)")),
              "topic": F.col("m.topic")}
    cells = stored(named.groupBy(*(c.alias(m) for m, c in margin.items())).agg(F.sum("m.n_tokens").alias("n_tokens")))
    rates = cell_rates(cells, share, targets=targets).withColumnsRenamed({m: f"in_{m}" for m in POWERS})
    placed = named.select("doc", "m", *(c.alias(f"in_{m}") for m, c in margin.items()))
    chance = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "m.n_tokens", "m.topic"), 11) / float(1 << 53)
    return placed.join(rates, ["in_source", "in_lang", "in_topic"]).select(
        "doc", "m.n_tokens", "m.topic", "probability", (chance < F.col("probability")).alias("drawn"))


def corpus_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide for every document of the corpus whether the balanced half of it holds the document."""
    drawn = drawn_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return drawn.select("doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability", "drawn")
