"""Count the word pieces of texts without building them.

Greedy word-piece tokenisation takes the longest vocabulary piece that a word starts
with, then the longest one of the rest, and so on. An automaton gives the number of
pieces in one pass over a word's bytes: a trie of the vocabulary where each node
knows which node to go on from when no longer piece fits (its failure link), and how
many pieces are finished by then.

Words are separated by ASCII white space and read in lower case. A word that the
vocabulary can't cover counts as one piece.

Odd input: null and empty texts have no words and no pieces. Repeated rows are
counted one by one. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: A byte that UTF-8 never uses stands for a word's end.
WORD_END = b"\xff"
CACHED_WORDS = 1 << 20


class PieceCounter(dict):
    """Number of pieces by word; words seen lately are kept."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}
        parent, byte, whole = [0], [0], [False]
        for piece in pieces:
            node = 0
            for b in piece:
                key = node << 8 | b
                if key not in self.step:
                    self.step[key] = len(parent)
                    parent.append(node)
                    byte.append(b)
                    whole.append(False)
                node = self.step[key]
            whole[node] = node > 0
        self.link, self.popped = [-1] * len(parent), [0] * len(parent)
        below: list[list[int]] = [[] for _ in parent]
        for node in range(1, len(parent)):
            below[parent[node]].append(node)
        queue = deque(below[0])
        while queue:
            node = queue.popleft()
            queue.extend(below[node])
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
            else:
                at, done = self._advance(self.link[parent[node]], self.popped[parent[node]], byte[node])
                self.link[node], self.popped[node] = at, done

    def _advance(self, node: int, done: int, b: int) -> tuple[int, int]:
        """Follow failure links until byte ``b`` fits; -1 if it never does."""
        while node >= 0:
            if (to := self.step.get(node << 8 | b)) is not None:
                return to, done
            done += self.popped[node]
            node = self.link[node]
        return -1, 0

    def __missing__(self, word: bytes) -> int:
        node = done = 0
        for b in word + WORD_END:
            node, done = self._advance(node, done, b)
            if node < 0:
                break
        while node > 0:
            done += self.popped[node]
            node = self.link[node]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = done if node == 0 else 1
        return count


def read_pieces(folder: str | None = None) -> list[bytes]:
    """The pieces of the word vocabulary in a tokenizer folder (TOKENIZER_DIR by default), as bytes.

    The file writes bytes as printable characters: printable ones stand for
    themselves, and the others, in order, for the characters from U+0100.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = json.load(file)["model"]["vocab"]
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = []
    for word in words:
        if not word.startswith("<|"):
            stem = word.removesuffix("</w>")
            pieces.append(bytes(byte[c] for c in stem) + (WORD_END if stem != word else b""))
    return pieces


def piece_counts(documents: DataFrame, pieces: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_pieces) of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            sizes = []
            for text in batch["text"]:
                words = (text.as_py() or "").lower().encode("utf-8", "replace").split()
                sizes.append((len(words), sum(map(counter.__getitem__, words))))
            n_words, n_pieces = zip(*sizes, strict=True) if sizes else ((), ())
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(n_words, pa.int64()),
                                   pa.array(n_pieces, pa.int64())], names=["doc_id", "n_words", "n_pieces"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_words bigint, n_pieces bigint")


def corpus_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document of the corpus in word pieces, to plan budgets before tokenising."""
    return piece_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_pieces())
