"""Exact deduplication against an index of live text digests.

A document's digest is the SHA-256 of its text with every run of ASCII white
space replaced by one space. Digests are dealt to shards by their value, and
each shard keeps its live digests behind a cuckoo filter: a miss proves that a
digest is new, a hit is verified against the stored keys of its bucket, and a
filter that overflows is rebuilt at twice the size from the stored keys.

Copies are combined within each input batch before digests are dealt out, so a
text that makes up a third of the corpus sends a few rows to its shard.

Odd input: a null text counts as empty. Of rows with the same doc_id and equal
texts, one stays. A null doc_id sorts after every other one.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.sources.scratch import stored

LIVE_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, copies bigint"
#: Digests that one shard indexes, about 90 MB of memory.
SHARD = 250_000


class DigestIndex:
    """Live digests of one shard: a cuckoo filter before bucketed keys.

    A bucket's keys map each digest to ``[smallest doc_id, its row, copies]``. A digest's
    home bucket holds its key, while its fingerprint may lie in the home bucket
    or the alternate one.
    """

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.keys: list[dict[bytes, list]] = [{} for _ in range(buckets)]

    def _place(self, digest: bytes) -> tuple[int, int]:
        """The home bucket and the 16-bit fingerprint, from separate bytes of the digest."""
        return int.from_bytes(digest[-8:], "big") & self.mask, int.from_bytes(digest[-10:-8], "big")

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 + 1)) & self.mask

    def may_hold(self, digest: bytes) -> bool:
        """False only if the digest is not live."""
        home, mark = self._place(digest)
        return mark in self.prints[home] or mark in self.prints[self._other(home, mark)]

    def find(self, digest: bytes) -> list | None:
        """The live entry of ``digest``, verified against its bucket's keys."""
        return self.keys[self._place(digest)[0]].get(digest) if self.may_hold(digest) else None

    def _add_print(self, bucket: int, mark: int) -> bool:
        for kick in range(self.MAX_KICKS):
            for at in (bucket, self._other(bucket, mark)):
                if len(self.prints[at]) < self.SLOTS:
                    self.prints[at].append(mark)
                    return True
            bucket = self._other(bucket, mark)
            mark, self.prints[bucket][kick % self.SLOTS] = self.prints[bucket][kick % self.SLOTS], mark
            bucket = self._other(bucket, mark)
        return False

    def insert(self, digest: bytes, doc_id: int | None, row: int, copies: int) -> None:
        """Add copies of a text; the smallest doc_id of a digest stands for it, and the smallest row of those."""
        entry = self.find(digest)
        if entry is not None:
            entry[:2] = min(entry[:2], [doc_id, row], key=lambda e: (e[0] is None, e[0] or 0, e[1]))
            entry[2] += copies
            return
        home, mark = self._place(digest)
        self.keys[home][digest] = [doc_id, row, copies]
        if not self._add_print(home, mark):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Forget a live digest; False if it was not live."""
        if self.find(digest) is None:
            return False
        home, mark = self._place(digest)
        del self.keys[home][digest]
        at = home if mark in self.prints[home] else self._other(home, mark)
        self.prints[at].remove(mark)
        return True

    def _grow(self) -> None:
        """Rebuild at twice the size from the stored keys, until every fingerprint fits."""
        live, buckets = list(self), len(self.keys)
        while True:
            buckets *= 2
            self._clear(buckets)
            for digest, *entry in live:
                home, mark = self._place(digest)
                self.keys[home][digest] = entry
                if not self._add_print(home, mark):
                    break
            else:
                return

    def __iter__(self) -> Iterator[tuple[bytes, int | None, int, int]]:
        return ((d, *e) for bucket in self.keys for d, e in bucket.items())


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, row, digest) of every document; ``row`` numbers them and is fixed once the result is stored."""
    return documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                            F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def _combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of each batch: its smallest doc_id, the row of that one and the number of copies."""
    for batch in batches:
        ordered = pa.table(batch).sort_by([("keep_id", "ascending"), ("keep_row", "ascending")])
        found = ordered.group_by("digest", use_threads=False).aggregate(
            [("keep_id", "first"), ("keep_row", "first"), ("copies", "sum")])
        yield from found.select(["digest", "keep_id_first", "keep_row_first", "copies_sum"]).rename_columns(
            ["digest", "keep_id", "keep_row", "copies"]).combine_chunks().to_batches()


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one shard's changes through its index and return what is live afterwards.

    Additions come with a positive number of copies. Zero copies delete a digest;
    deletions count after all additions.
    """
    index, gone = DigestIndex(), []
    for batch in batches:
        for digest, doc_id, row, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if copies:
                index.insert(digest, doc_id, row, copies)
            else:
                gone.append(digest)
    for digest in gone:
        index.delete(digest)
    rows = list(index)
    for at in range(0, len(rows), 20_000):
        digest, *numbers = zip(*rows[at:at + 20_000], strict=True)
        yield pa.record_batch([pa.array(digest, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
                              names=["digest", "keep_id", "keep_row", "copies"])


def live_digests(digests: DataFrame, live: DataFrame | None = None,
                 removed: DataFrame | None = None) -> DataFrame:
    """The live digests after adding documents to an index and removing digests from it.

    ``digests``: (doc_id, row, digest) of arriving documents, stored. ``live``: an earlier
    result to continue from. ``removed``: digests to forget, so that an equal text counts
    as new next time. Returns one row per live digest: digest, keep_id, keep_row, copies;
    ``keep_row`` is -1 where a document of the earlier result stays.
    """
    nothing = F.lit(None).cast("bigint")
    changes = digests.select("digest", F.col("doc_id").cast("bigint").alias("keep_id"), F.col("row").alias("keep_row"),
                             F.lit(1).cast("bigint").alias("copies")).mapInArrow(_combined, LIVE_SCHEMA)
    if live is not None:
        changes = changes.unionByName(live.select(
            "digest", "keep_id", F.lit(-1).cast("bigint").alias("keep_row"), "copies"))
    if removed is not None:
        changes = changes.unionByName(removed.select(
            "digest", nothing.alias("keep_id"), nothing.alias("keep_row"), F.lit(0).cast("bigint").alias("copies")))
    shards = 1 + sum(part.count() for part in (digests, live) if part is not None) // SHARD
    return changes.repartition(shards, "digest").mapInArrow(_indexed, LIVE_SCHEMA)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: which document of its equal texts stays, and how many there are."""
    digests = stored(text_digests(documents))
    live = stored(live_digests(digests))
    return digests.join(live, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all exact copies in the corpus, so that each text is trained on once."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
