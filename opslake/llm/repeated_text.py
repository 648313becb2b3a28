"""Maximal repeats across documents, read off an enhanced suffix array.

Passages of at least ``SIZE`` bytes that stand in several documents are found by
sorting suffixes and scanning the lengths of their common prefixes with a stack:
every interval of suffixes that share a prefix, and differ in the byte before it, is
one maximal repeat with all its occurrences.

A whole corpus has no single suffix array. Each window of ``SIZE`` bytes is therefore
dealt out by its anchor, the run of ``ANCHOR`` bytes in it with the least hash. Equal
windows have equal anchors, so they meet in one shard, and neighbouring windows mostly
share an anchor and travel as one stretch of text. Each shard builds the suffix array
of its stretches. A repeat longer than a stretch comes as a chain of overlapping ones.

Equal stretches of one run of documents are sent once, with the smallest doc_id; the
other copies are known to repeat it and are settled where they are. So a passage that
a third of the corpus holds reaches its shard once per run.

Odd input: a null text is empty. Texts under ``SIZE`` bytes have no repeats. A null
doc_id sorts after all others. Rows with the same doc_id don't repeat each other, and
equal rows get equal results. An empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.words import BASE, BYTE, mixed
from opslake.sources.scratch import stored

SIZE = 50
ANCHOR = 12
PIECE = 1 << 19
RUN = 1 << 23
CHUNK = 20_000
SHARD = 1 << 23
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NO_ID = np.iinfo(np.int64).max

DEALT_SCHEMA = "shard int, texts binary, sizes binary, contexts binary, places binary, docs binary, names binary"
PLACES_SCHEMA = "doc_id bigint, tag bigint, places binary"
GROUP_SCHEMA = "repeat bigint, n_bytes bigint, stretch bigint, doc_id bigint, start bigint"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
DOC = np.dtype([("id", "<i8"), ("tag", "<u4"), ("begin", "<i8")])


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` bytes."""
    part, total, done = BYTE[data], np.zeros(len(data) + 1, np.uint64), 0
    for bit in range(size.bit_length()):
        step = 1 << bit
        up = np.uint64(pow(BASE, step, 1 << 64))
        if size & step:
            later = part[done:]
            total = total[:len(later)] * up + later
            done += step
        part = part[:-step] * up + part[step:]
    return mixed(total[:max(0, len(data) - size + 1)])


def stretches(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of a buffer by anchor: stretch begin, stretch end, anchor and its hash.

    ``valid`` marks the places where a window may begin.
    """
    index = np.uint64((1 << 24) - 1)
    hashes = run_hashes(data, ANCHOR)
    least = (hashes & ~index) | np.arange(len(hashes), dtype=np.uint64)
    spread, width = SIZE - ANCHOR + 1, 1
    while width < spread:
        step = min(width, spread - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begins = np.flatnonzero(valid)
    anchor = (least[begins] & index).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor))[:len(first)] - 1
    return begins[first], begins[last] + SIZE, anchor[first], hashes[anchor[first]]


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[:len(start)])
    return start[new], reach[np.append(new[1:], len(start))[:len(new)] - 1]


def _packed(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def _unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def name_of(text: bytes) -> int:
    """A 64-bit name for a piece of text, the same in every task."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _dealer(shards: int, named: bool = False) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the stretches of documents to shards by their anchors.

    With ``named``, the spans that are settled at once also carry the name of their text.
    """

    def run(batches):
        count = 0
        for batch in batches:
            table = pa.table({"id": batch["doc_id"], "tag": batch["tag"],
                              "text": batch["text"].cast(pa.large_binary()).fill_null(b"")})
            table = table.take(pc.sort_indices(table["id"])).combine_chunks()
            text = table["text"].chunk(0) if len(table) else pa.array([], pa.large_binary())
            _, offsets, data = text.buffers() if len(text) else (None, None, None)
            if not data:
                continue
            offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
            data = np.frombuffer(data, np.uint8)
            docs = np.empty(len(text), DOC)
            docs["id"], docs["tag"], docs["begin"] = table["id"].fill_null(NO_ID), table["tag"], offsets[:-1]
            for begin in range(int(offsets[0]), int(offsets[-1]), RUN):
                count += 1
                rows = _dealt_run(data, offsets, docs, begin, shards, count, named)
                yield pa.RecordBatch.from_pylist(list(rows), schema=_arrow(DEALT_SCHEMA))
    return run


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])


def _dealt_run(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, begin: int, shards: int,
               count: int, named: bool) -> Iterator[dict]:
    """One row per shard for the windows that begin in a run of the buffer."""
    end = min(begin + RUN, int(offsets[-1]))
    found = []
    for at in range(begin, end, PIECE):
        stop = min(at + PIECE + SIZE - 1, int(offsets[-1]))
        part = data[at:stop]
        if len(part) < SIZE:
            continue
        valid = np.ones(len(part) - SIZE + 1, bool)
        ends = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop, "left")] - at
        across = (ends[:, None] - np.arange(1, SIZE)).ravel()
        valid[across[(across >= 0) & (across < len(valid))]] = False
        low, high, anchor, hashes = stretches(part, valid)
        found.append((low + at, high + at, anchor - low, hashes))
    if not found:
        return
    low, high, anchor, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    shard = (hashes >> np.uint64(24)) % np.uint64(shards)
    doc = np.searchsorted(offsets, low, "right") - 1
    buffer = memoryview(data)
    texts = [bytes(buffer[a:b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)]
    seen: dict[bytes, int] = {}
    same = np.array([seen.setdefault(t, i) for i, t in enumerate(texts)], np.int64)
    copy = docs["id"][doc[same]] < docs["id"][doc]
    if copy.any():
        names = np.array([name_of(texts[i]) for i in np.flatnonzero(copy).tolist()]) if named else same[:0]
        yield _dealt_row(count % shards, [], anchor[:0], high[copy] - low[copy], low[copy], doc[copy], docs) | {
            "names": _packed(names)}
    kept = np.flatnonzero(~copy)
    kept = kept[np.argsort(shard[kept], kind="stable")]
    for part in np.split(kept, np.flatnonzero(np.diff(shard[kept])) + 1):
        if len(part):
            own = part[same[part] == part]
            yield _dealt_row(int(shard[part[0]]), [texts[i] for i in own.tolist()], anchor[own],
                             np.searchsorted(own, same[part]), low[part], doc[part], docs)


def _dealt_row(shard, texts, anchor, context, low, doc, docs) -> dict:
    """Distinct stretches and where they stand: ``context`` is a stretch's number.

    Without stretches, spans that repeat an earlier document: ``context`` is their length.
    """
    used = np.unique(doc)
    places = np.diff(low, prepend=0).astype("<i8")
    return {"shard": shard, "texts": zstandard.compress(b"".join(texts), 3) if texts else None,
            "sizes": _packed(np.array([[len(t) for t in texts], anchor], np.uint8)),
            "contexts": _packed(np.diff(context, prepend=0).astype("<i4")), "places": _packed(places),
            "docs": _packed(docs[used])}


def repeat_intervals(shared: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of a suffix array: (length, first suffix, end of its suffixes).

    ``shared[i]`` is the common prefix of suffixes i - 1 and i. ``before[i]`` is the byte
    before suffix i, or -1 if it can't be extended to the left. An interval is yielded if
    its suffixes share ``SIZE`` bytes or more and don't all follow the same byte.
    """
    open_intervals: list[list[int]] = []  # length, first suffix, byte before all of them or -1
    for i in range(1, len(before) + 1):
        length = shared[i] if i < len(before) else 0
        first, left = i - 1, before[i - 1]
        while open_intervals and open_intervals[-1][0] > length:
            depth, first, other = open_intervals.pop()
            left = left if left == other else -1
            if left < 0:
                yield depth, first, i
        if length >= SIZE:
            if open_intervals and open_intervals[-1][0] == length:
                if open_intervals[-1][2] != left:
                    open_intervals[-1][2] = -1
            else:
                open_intervals.append([length, first, left])


class SuffixArray:
    """The suffixes of some stretches at which a maximal repeat may begin, in order."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        begins = np.append(0, ends[:-1])
        windows = np.ones(len(data) - SIZE + 1, bool)
        windows[(ends[:-1, None] - np.arange(1, SIZE)).ravel()] = False
        at = np.flatnonzero(windows)
        text = np.searchsorted(ends, at, "right")
        left = np.where(at == begins[text], -1, data[at - 1].astype(np.int16))
        # A window that occurs once, or always after the same byte, begins no maximal repeat.
        key = run_hashes(data, SIZE)[at]
        order = np.argsort(key)
        key = key[order]
        group = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(group, len(key)))
        low, high = np.minimum.reduceat(left[order], group), np.maximum.reduceat(left[order], group)
        chosen = np.sort(order[np.repeat((sizes > 1) & ((low < 0) | (low != high)), sizes)])
        at, text, left = at[chosen], text[chosen], left[chosen]
        suffixes = [texts[t][p:] for t, p in zip(text.tolist(), (at - begins[text]).tolist(), strict=True)]
        rank = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
        self.text, self.place, self.before = text[rank], (at - begins[text])[rank], left[rank]
        self.shared = self._common_prefixes([suffixes[i] for i in rank.tolist()])

    @staticmethod
    def _common_prefixes(suffixes: list[bytes]) -> np.ndarray:
        if not suffixes:
            return np.empty(0, np.int64)
        width = max(map(len, suffixes)) + 1
        rows = np.array(suffixes, f"S{width}").view(np.uint8).reshape(len(suffixes), width)
        sizes = np.array([len(s) for s in suffixes])
        differs = rows[1:] != rows[:-1]
        differs[:, -1] = True
        return np.append(0, np.minimum(differs.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1])))

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        return repeat_intervals(self.shared.tolist(), self.before.tolist())


class Shard:
    """All stretches that were dealt to one shard, and the documents that hold them."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self.settled: list[tuple[np.ndarray, ...]] = []
        self.settled_names: list[np.ndarray] = []
        self.texts: list[bytes] = []
        anchors: list[bytes] = []  # one value per run of documents
        known: dict[bytes, int] = {}
        found = [(np.empty(0, np.int64), np.empty(0, DOC), np.empty(0, np.int64))]
        for batch in batches:
            for row in batch.to_pylist():
                place = np.cumsum(_unpacked(row["places"], "<i8"))
                docs = _unpacked(row["docs"], DOC)
                doc = docs[np.searchsorted(docs["begin"], place, "right") - 1]
                context = np.cumsum(_unpacked(row["contexts"], "<i4"))
                if row["texts"] is None:
                    self.settled.append((doc, place - doc["begin"], context))
                    self.settled_names.append(_unpacked(row["names"], np.int64))
                    continue
                data = zstandard.decompress(row["texts"])
                sizes, anchor = _unpacked(row["sizes"], np.uint8).reshape(2, -1)
                ends = np.cumsum(sizes, dtype=np.int64)
                number, fresh = [], []
                for begin, end, at in zip((ends - sizes).tolist(), ends.tolist(), anchor.tolist(), strict=True):
                    text = data[begin:end]
                    number.append(known.setdefault(text, len(known)))
                    if len(known) > len(self.texts):
                        self.texts.append(text)
                        fresh.append(text[at:at + ANCHOR])
                anchors.append(b"".join(fresh))
                found.append((np.array(number, np.int64)[context], doc, place - doc["begin"]))
        self.context, self.doc, self.start = (np.concatenate(x) for x in zip(*found, strict=True))
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.first = np.full(len(self.texts), NO_ID)
        np.minimum.at(self.first, self.context, self.doc["id"])
        self.anchors = np.frombuffer(b"".join(anchors), f"S{ANCHOR}")

    def related(self) -> Iterator[np.ndarray]:
        """Stretches that share their anchor with another one, in runs of whole groups."""
        order = np.argsort(self.anchors, kind="stable")
        ordered = self.anchors[order]
        groups = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(order)])
        sizes = np.diff(np.append(groups, len(order)))
        order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(order):
            end = int(ends[min(np.searchsorted(ends, begin + CHUNK), len(ends) - 1)])
            yield order[begin:end]
            begin = end

    def later_spans(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(documents, starts, lengths) of text that also stands in a document with a smaller id."""
        yield from self.settled
        copy = self.doc["id"] > self.first[self.context]
        yield self.doc[copy], self.start[copy], self.sizes[self.context[copy]]
        order = np.flatnonzero(~copy)
        order = order[np.argsort(self.context[order], kind="stable")]
        held = self.context[order]
        for run in self.related():
            array = SuffixArray([self.texts[i] for i in run.tolist()])
            ids = self.first[run][array.text]
            longest = np.zeros(len(ids), np.int64)
            for length, begin, end in array.repeats():
                part, own = longest[begin:end], ids[begin:end]
                part[(own > own.min()) & (part < length)] = length
            hit = np.flatnonzero(longest)
            context = run[array.text[hit]]
            low, high = np.searchsorted(held, context, "left"), np.searchsorted(held, context, "right")
            each = np.repeat(np.arange(len(hit)), high - low)
            at = order[np.arange(len(each)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            yield self.doc[at], self.start[at] + array.place[hit][each], longest[hit][each]


    def groups(self) -> Iterator[tuple]:
        """Rows of two kinds: where named stretches stand, and which maximal repeats they hold.

        (None, None, stretch, doc_id, start) and (repeat, length, stretch, None, start in it).
        """
        names = np.array([name_of(t) for t in self.texts], np.int64)
        times = np.bincount(self.context, minlength=len(self.texts))
        for (doc, start, size), name in zip(self.settled, self.settled_names, strict=True):
            yield from ((None, None, n, d, s) for n, d, s in zip(name.tolist(), doc["id"].tolist(), start.tolist(),
                                                                 strict=True))
            yield from ((n, k, n, None, 0) for n, k in set(zip(name.tolist(), size.tolist(), strict=True)))
        yield from ((None, None, n, d, s) for n, d, s in zip(names[self.context].tolist(), self.doc["id"].tolist(),
                                                             self.start.tolist(), strict=True))
        yield from ((n, k, n, None, 0) for n, k in zip(names[times > 1].tolist(), self.sizes[times > 1].tolist(),
                                                       strict=True))
        for run in self.related():
            array = SuffixArray([self.texts[i] for i in run.tolist()])
            for length, begin, end in array.repeats():
                texts, places = run[array.text[begin:end]], array.place[begin:end].tolist()
                repeat = name_of(self.texts[texts[0]][places[0]:places[0] + length])
                yield from ((repeat, length, n, None, p) for n, p in zip(names[texts].tolist(), places, strict=True))


def _grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's stretches and maximal repeats, as rows."""
    rows = Shard(batches).groups()
    while part := list(islice(rows, 50_000)):
        repeat, size, stretch, doc_id, start = zip(*part, strict=True)
        doc_id = [None if d == NO_ID else d for d in doc_id]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (repeat, size, stretch, doc_id, start)],
                              schema=_arrow(GROUP_SCHEMA))


def _later_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's repeated spans, each with its start and end in one value."""
    doc, start, size = (np.concatenate(x) for x in zip(*Shard(batches).later_spans(), strict=True))
    order = np.lexsort((doc["tag"], doc["id"]))
    doc, start, size = doc[order], start[order], size[order]
    new = np.append(True, (doc["id"][1:] != doc["id"][:-1]) | (doc["tag"][1:] != doc["tag"][:-1]))[:len(doc)]
    documents, shift = doc[new], np.cumsum(new) - 1 << 40
    start, end = merged(start + shift, start + size + shift)
    doc, inner = documents[start >> 40], (1 << 40) - 1
    pairs = np.stack([start & inner, end & inner], axis=1).astype("<i8")
    for at in range(0, len(doc), 50_000):
        ids, part = doc["id"][at:at + 50_000], pairs[at:at + 50_000]
        places = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(part), [None, pa.py_buffer(part.tobytes())])
        yield pa.record_batch([pa.array(ids, pa.int64(), mask=ids == NO_ID),
                               pa.array(doc["tag"][at:at + 50_000].astype(np.int64)), places.cast(pa.binary())],
                              names=["doc_id", "tag", "places"])


def _tagged(documents: DataFrame) -> DataFrame:
    """Documents with a checksum that tells texts under one doc_id apart."""
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tag"))


def _dealt(documents: DataFrame, named: bool = False) -> DataFrame:
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(size // SHARD + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return _tagged(documents).mapInArrow(_dealer(shards, named), DEALT_SCHEMA).repartitionById(shards, "shard")


def repeat_groups(documents: DataFrame) -> DataFrame:
    """Maximal repeats with all their occurrences: repeat, n_bytes, doc_id, start.

    ``repeat`` names the repeated text, ``start`` counts UTF-8 bytes. Text that repeats
    within one document only is a group too. Repeats and occurrences meet in a join on
    the stretches that hold them, so no task holds a whole group. Where the scan of a
    task's texts goes from one piece to the next, about every ``PIECE`` bytes, a stretch
    is cut in two; an occurrence of a longer repeat there comes as its two parts.
    """
    found = stored(_dealt(documents, named=True).mapInArrow(_grouped, GROUP_SCHEMA))
    repeats = found.where("repeat is not null").select("repeat", "n_bytes", "stretch", F.col("start").alias("at")).distinct()
    places = found.where("repeat is null").select("stretch", "doc_id", "start")
    return repeats.join(places, "stretch").select(
        "repeat", "n_bytes", "doc_id", (F.col("start") + F.col("at")).alias("start")).distinct()


def later_repeats(documents: DataFrame) -> DataFrame:
    """Text that also stands in a document with a smaller doc_id.

    Returns (doc_id, tag, places), one row per span that a shard found; spans may
    overlap. ``places`` holds start and end in UTF-8 bytes as two little-endian 64-bit
    numbers, ``tag`` is the CRC-32 of the text.
    """
    return _dealt(documents).mapInArrow(_later_places, PLACES_SCHEMA)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their spans, as a digest and counts."""
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places")), strict=True):
            data, start, end = text or b"", (), ()
            if places:
                start, end = merged(*np.frombuffer(b"".join(places), "<i8").reshape(-1, 2).T)
                start, end = start.tolist(), end.tolist()
            digest, at = hashlib.sha256(), 0
            for a, b in zip(start, end, strict=True):
                digest.update(data[at:a])
                at = b
            digest.update(data[at:])
            rows.append((doc_id, len(data), sum(end) - sum(start), len(start), digest.hexdigest()))
        yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), _arrow(RESULT_SCHEMA),
                                                                   strict=True)] if rows else
                              [pa.array([], k.type) for k in _arrow(RESULT_SCHEMA)], schema=_arrow(RESULT_SCHEMA))


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document once text that an earlier one holds is removed.

    One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept_sha256, the digest of the remaining bytes.
    """
    # The stretches take more disk than the texts. Spark drops them once the spans are
    # stored, before the texts are shuffled.
    conf = documents.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        found = stored(later_repeats(documents))
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    spans = found.groupBy("doc_id", "tag").agg(F.collect_list("places").alias("places"))
    texts = _tagged(documents).withColumn("text", F.col("text").cast("binary"))
    texts_with_spans = texts.join(spans, texts.doc_id.eqNullSafe(spans.doc_id) & (texts.tag == spans.tag), "left")
    return texts_with_spans.select(texts.doc_id, "text", "places").mapInArrow(_cut, RESULT_SCHEMA)


def corpus_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document of the corpus already holds."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
