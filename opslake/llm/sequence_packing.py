"""Pack tokenised documents into training sequences, in their order.

Documents are read as one stream of tokens, each with an end token. The stream is
cut into windows of at most ``length`` tokens. Dynamic programming chooses the cuts
that minimise padding plus a penalty for each document that a cut goes through:
none at a document's end, a small one at a sentence's end, a larger one elsewhere.
The best start of a window is the minimum over a sliding range of earlier cuts,
which a monotone queue gives in constant time.

Each task packs its documents in groups of bounded size, so memory doesn't grow with
the table. Sequence ids hold the task's number and are unique in a result.

Odd input: a null or empty text has the end token only. Repeated rows are packed one
by one, and a null doc_id stays null. Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

LENGTH, END = 1024, 0
GROUP_TOKENS = 1 << 20
#: Padding tokens that one cut at a sentence's end, or elsewhere in a document, is worth.
SENTENCE_COST, INNER_COST = 2, 12
#: Spacing of the cuts offered where no sentence ends.
STEP = 64
PIECE = 1 << 18

#: The vocabulary's split pattern and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary of a tokenizer folder (TOKENIZER_DIR by default)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from text to ids. Very long texts are encoded in pieces, cut where a new word begins."""
    coding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    between_words = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

    def ids(text: str) -> list[int]:
        if len(text) <= PIECE:
            return coding.encode(text, allowed_special="all") if "<|endoftext|>" in text else coding.encode_ordinary(text)
        gap = between_words.search(text, PIECE)
        cuts = [0]
        while gap:
            cuts.append(gap.start())
            gap = between_words.search(text, gap.start() + PIECE)
        cuts.append(len(text))
        return [i for a, b in zip(cuts, cuts[1:], strict=False)
                for i in coding.encode(text[a:b], allowed_special="all")]
    return ids


def best_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """The cuts among ``places`` (ascending, from 0 to the end) with the least padding plus cost.

    Neighbouring places lie at most ``length`` apart.
    """
    total, came = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + place, index), ascending
    first = 0
    for j in range(1, len(places)):
        place = places[j]
        first = place - length
        while places[queue[0][1]] < first:
            queue.popleft()
        best, came[j] = queue[0]
        total[j] = best + length - place + costs[j]
        key = total[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return [0, *reversed(cuts)]


def pack(ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> np.ndarray:
    """Window bounds for a stream of documents that end at ``ends``."""
    known = np.union1d(np.append(0, ends), sentence_ends)
    gaps = np.diff(known)
    wide = np.flatnonzero(gaps > STEP)
    inner = [np.arange(known[i] + STEP, known[i + 1], STEP) for i in wide]
    places = np.union1d(known, np.concatenate(inner)) if inner else known
    costs = np.full(len(places), INNER_COST)
    costs[np.isin(places, sentence_ends, assume_unique=False)] = SENTENCE_COST
    costs[np.isin(places, ends)] = 0
    return np.array(best_cuts(places.tolist(), costs.tolist(), length))


def _packer(ranks, length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        encode, task, sequences = encoder(ranks.value), TaskContext.get().partitionId() << 33, 0
        closes = np.zeros(max(ranks.value.values()) + 2, bool)
        closes[[rank for token, rank in ranks.value.items() if token.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in token]] = True

        def packed(doc_ids, texts):
            nonlocal sequences
            sizes = np.array([len(t) for t in texts])
            stream, ends = np.concatenate(texts), np.cumsum(sizes)
            bounds = pack(ends, np.flatnonzero(closes[stream]) + 1, length)
            cuts = np.union1d(bounds, ends)
            begin, end = cuts[:-1], cuts[1:]
            doc = np.searchsorted(ends, begin, "right")
            window = np.searchsorted(bounds, begin, "right") - 1
            raw = memoryview(stream.astype("<u4").view(np.uint8))
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            columns = [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), begin - (ends - sizes)[doc], end - begin,
                       np.array(crc, np.int64), sizes[doc], task + sequences + window, begin - bounds[window]]
            sequences += len(bounds) - 1
            return pa.record_batch(columns, names=[c.split()[0] for c in PIECES.split(", ")])

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                texts.append(np.array([*encode(text.as_py() or ""), END], np.uint32))
                doc_ids.append(doc_id)
                held += len(texts[-1])
                if held >= GROUP_TOKENS:
                    yield packed(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield packed(doc_ids, texts)
    return run


def packed_sequences(documents: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """The pieces of documents in each sequence: which tokens they hold and where they lie."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return documents.select("doc_id", "text").mapInArrow(_packer(shared, length), PIECES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 1,024 tokens."""
    return packed_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
