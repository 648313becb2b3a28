"""Documents linked by the Jaccard similarity of their word n-grams.

Two documents link when their sets of 5-word n-grams overlap by 75 % of their
union. The join never compares all documents:

1. Documents with equal sets form one node, and only nodes are joined.
2. Similar sets share n-grams early in any fixed order (prefix filtering). Each
   node looks up a prefix of its n-grams, in hash order, and learns how many
   others hold each of them. Nodes that share too few of these have no partner.
3. The others join on the rarest n-grams of that prefix. Pairs must pass the
   length filter, the positional filter on the rest of the prefix, and the suffix
   filter, which bounds how far the sets differ: where one has an even and the
   other an odd number of n-grams in a hash range, they differ by one at least.
4. Every pair that is left is verified once, on the full sets.

A node's n-grams that no other candidate holds cannot be in any overlap, so they
count against it in the length filter too.

Groups of thousands of near copies would give all their pairs. So the members of
an n-gram first meet its most typical member only (the one with the smallest
share of n-grams of its own), then a few more; what links joins up, and only pairs
that still lie in different components are compared in the last round. No link
between components is lost.

Odd input: a text without words (or null) links with nothing. Texts of fewer than
five words are one n-gram. Rows that repeat a doc_id are separate rows of one
result id. A document with a null doc_id takes the component of an equal set, and
is alone otherwise. Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.words import mixed, shingle_sets, small_parts
from opslake.operators.components import component_labels
from opslake.sources.scratch import stored

WORDS, PERCENT, RANGES = 5, 75, 1024
#: Members of an n-gram that the others meet, in each round before the last.
MEETINGS = (1, 8)

Arrow = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def least_shared(size, percent: int):
    """The smallest overlap that a set of this size has with any partner."""
    return (size * percent + 99) // 100


def spare(size):
    """N-grams that a node looks up beyond the shortest safe prefix, plus one."""
    return size // 16 + 1


def set_key(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def parities(grams: np.ndarray) -> list[int]:
    """For each hash range, one bit: whether the set has an odd number of n-grams there."""
    counts = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=RANGES)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64).tolist()


def _summaries(size: int) -> Arrow:
    def run(batches):
        for batch in batches:
            sets = [(len(g), set_key(g) if len(g) else None, parities(g)) for g in shingle_sets(batch["text"], size)]
            n, key, spread = zip(*sets, strict=True) if sets else ((), (), ())
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()),
                                   pa.array(key, pa.int64()), pa.array(spread, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "key", "spread"])
    return run


def _lookups(size: int, percent: int) -> Arrow:
    def run(batches):
        for batch in batches:
            seen = set()
            for part in small_parts(batch):
                grams, keys, sizes = [], [], []
                for g in shingle_sets(part["text"], size):
                    n = len(g)
                    if n and (key := set_key(g)) not in seen:
                        seen.add(key)
                        grams.append(g[:n - least_shared(n, percent) + spare(n)].view(np.int64))
                        keys.append(key)
                        sizes.append(n)
                if grams:
                    times = [len(g) for g in grams]
                    yield pa.record_batch([np.concatenate(grams), np.repeat(np.array(keys, np.int64), times),
                                           np.repeat(np.array(sizes, np.int32), times)],
                                          names=["gram", "key", "n"])
    return run


def _sets(size: int) -> Arrow:
    def run(batches):
        for part in (p for batch in batches for p in small_parts(batch)):
            sets = [g for g in shingle_sets(part["text"], size) if len(g)]
            yield pa.record_batch([pa.array([set_key(g) for g in sets], pa.int64()),
                                   pa.array([g.view(np.int64) for g in sets], pa.list_(pa.int64()))],
                                  names=["key", "grams"])
    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filters on two members of one n-gram."""
    return F.expr(f"""
        100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)
        AND (100 + {percent}) * least({a}.known, {b}.known) >= {percent} * ({a}.n + {b}.n)
        AND 1 + least({a}.after, {b}.after) >= least({a}.n, {b}.n) DIV 16 + 1
        AND (100 + {percent}) * aggregate(zip_with({a}.spread, {b}.spread, (x, y) -> bit_count(x ^ y)), 0, (t, x) -> t + x)
            <= (100 - {percent}) * ({a}.n + {b}.n)""")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    left, right = (sets.select(F.col("key").alias(k), F.col("grams").alias(g)) for k, g in (("a", "x"), ("b", "y")))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b").distinct())


def _members(documents: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Nodes under the rarest n-grams of their prefix, if enough of it is shared."""
    lookups = documents.select("text").mapInArrow(_lookups(size, percent), "gram bigint, key bigint, n int")
    # Copies of one set count too: that only adds candidates, and carries no keys through the shuffle.
    held = lookups.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    need = F.expr(f"(n * {percent} + 99) DIV 100 DIV 16 + 1").cast("int")
    return (lookups.join(held, "gram").groupBy("key", "n")
            .agg(F.sort_array(F.collect_set(F.struct("held", "gram"))).alias("shared"))
            .withColumn("need", need).where("size(shared) >= need")
            .select("key", "n", F.size("shared").alias("of"),
                    F.posexplode(F.expr("slice(shared, 1, size(shared) - need + 1)")).alias("at", "shared"))
            .join(nodes.select("key", "spread"), "key")
            .select(F.col("shared.gram").alias("gram"), F.struct(
                "key", "n", (F.col("of") - F.col("at") - 1).alias("after"), "spread").alias("m")))


def _with_known(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members with the number of their n-grams that other candidates hold, if that can be enough."""
    own = (sets.dropDuplicates(["key"]).select("key", F.explode("grams").alias("gram")).groupBy("gram")
           .agg(F.min("key").alias("key"), F.count("*").alias("held")).where("held = 1")
           .groupBy("key").agg(F.count("*").cast("int").alias("own")))
    known = F.col("m.n") - F.coalesce("own", F.lit(0))
    return (members.join(own, members.m.key == own.key, "left").where(100 * known >= percent * F.col("m.n"))
            .select("gram", F.col("m").withField("known", known).alias("m")))


def similar_sets(documents: DataFrame, nodes: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(node, label) of all nodes that link with another one.

    ``nodes``: key, spread and one doc_id of each distinct set.
    """
    members = stored(_members(documents, nodes, size, percent))
    wanted = members.select("m.key").distinct().join(nodes, "key").select("doc_id")
    # A semi join, since ids may repeat or be null.
    sets = stored(documents.select("doc_id", "text").join(
        wanted, documents.doc_id.eqNullSafe(wanted.doc_id), "left_semi").select("text")
                  .mapInArrow(_sets(size), "key bigint, grams array<bigint>"))
    members = stored(_with_known(members, sets, percent))
    links = members.sparkSession.createDataFrame([], "a bigint, b bigint")
    labels, tried = links.toDF("node", "label"), links
    for meetings in (*MEETINGS, None):
        placed = members.join(labels.withColumnRenamed("node", "key"), members.m.key == F.col("key"), "left").select(
            "gram", "m", F.coalesce("label", "m.key").alias("label"))
        if meetings:
            group = F.pmod(F.xxhash64("m.key"), F.lit(meetings))
            order = 1 - F.col("m.known") / F.col("m.n")
            met = placed.groupBy("gram").agg(
                F.min("label").alias("low"), F.max("label").alias("high"),
                *(F.min(F.when(group == i, F.struct(order, "m", "label"))).alias(f"m{i}")
                  for i in range(meetings)))
            met = met.where("low < high").select("gram", F.explode(F.array(*(f"m{i}" for i in range(meetings)))).alias("o"))
            met = met.where("o is not null").select("gram", F.col("o.m").alias("o"), F.col("o.label").alias("other"))
        else:
            still = placed.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"))
            placed = placed.join(still.where("low < high").select("gram"), "gram")
            met = placed.select("gram", F.col("m").alias("o"), F.col("label").alias("other"))
        pairs = placed.join(met, (placed.gram == met.gram) & (placed.label != met.other)
                            & ((placed.m.key < met.o.key) if not meetings else F.lit(True))
                            & _may_link("m", "o", percent))
        pairs = stored(pairs.select(F.least("m.key", "o.key").alias("a"), F.greatest("m.key", "o.key").alias("b"))
                       .distinct().join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        found = stored(_verified(pairs, sets, percent))
        if not found.isEmpty():
            links = links.union(found)
            labels = component_labels(links)
    return labels


def linked_documents(documents: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it reaches."""
    summed = stored(documents.select("doc_id", "text").mapInArrow(
        _summaries(size), "doc_id bigint, n_shingles bigint, key bigint, spread array<bigint>"))
    nodes = stored(summed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("spread").alias("spread")))
    labels = similar_sets(documents, nodes, size, percent).withColumnRenamed("node", "key")
    placed = nodes.join(labels, "key", "left").select("key", "doc_id", F.coalesce("label", "key").alias("label"))
    smallest = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = stored(placed.join(smallest, "label").select("key", "component_id"))
    return summed.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the corpus into near copies, so that one of each group can stay."""
    return linked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
