"""Spelling variants: words of a corpus that differ by one letter from a far commoner one.

Every prefix of a word is a node of a trie, and every suffix a node of the trie of
reversed words. Nodes are numbered by a 64-bit hash of their path, so tasks number them
alike without a shared table. A word enters a dictionary of integer pairs once for each
letter it can skip (nodes before and after the letter) and once for each place where a
letter could be put in (nodes on both sides). Words that skip the same place differ by
one replaced letter; a word that skips a letter meets the one that lacks it.

A pair holds at most one word per letter of the alphabet, so its neighbours are found
inside the pair. Of equal neighbouring letters only the first is skipped to meet shorter
words, so two words meet once.

Odd input: null texts have no words. Repeated rows count again. Words of any length work.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.words import BASE, BYTE, mixed
from opslake.sources.scratch import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
COMMONER = 10
NOISE = 31
HELD_WORDS = 200_000

RUNS = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}")
LOWER = {c: c + 32 for c in range(65, 91)}

COUNT_SCHEMA = "word string, n bigint"
PAIR_SCHEMA = "front bigint, back bigint, id bigint, n bigint, skips boolean, meets boolean"


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their numbers of occurrences, combined as far as memory allows."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for run, times in Counter(RUNS.findall(text or "")).items():
                run = run.lower() if run.isascii() else run.translate(LOWER)
                drawn = zlib.crc32(f"{doc_id}:{run}".encode())
                if drawn % NOISE == 0:
                    at = drawn % len(run)
                    run = run[:at] + run[at + 1:]
                    if len(run) < LEAST_LENGTH:
                        continue
                counts[run] += times
            if len(counts) > HELD_WORDS:
                yield _count_batch(counts)
                counts = Counter()
    yield _count_batch(counts)


def _count_batch(counts: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                           names=["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): words of ``LEAST_LENGTH`` letters or more that occur ``LEAST_COUNT`` times or more.

    Words are runs of Latin letters with A-Z in lower case. One run in ``NOISE``, drawn
    by document and word, loses a letter as typing would, so the corpus holds misspellings
    of known origin.
    """
    return documents.select("doc_id", "text").mapInArrow(_counted, COUNT_SCHEMA).groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def node_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes before and after every letter and every gap of each word."""
    for batch in batches:
        for at in range(0, len(batch), 5_000):
            yield _pairs(batch.slice(at, 5_000))


def _pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = [w.encode("latin-1") for w in batch["word"].to_pylist()]
    letters = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(letters)) - begins[word]
    power = np.cumprod(np.append(np.uint64(1), np.full(sizes.max(), BASE, np.uint64)))
    forward = np.append(np.uint64(0), np.cumsum(BYTE[letters] * power[place]))
    backward = np.append(np.uint64(0), np.cumsum(BYTE[letters] * power[sizes[word] - 1 - place]))

    def front(at, w):
        return mixed(forward[at] - forward[begins[w]] + (at - begins[w]).astype(np.uint64)).view(np.int64)

    def back(at, w):
        return mixed(backward[ends[w]] - backward[at] + (ends[w] - at).astype(np.uint64)).view(np.int64)

    at = np.arange(len(letters))
    gap_word = np.repeat(np.arange(len(words)), sizes + 1)
    gap = np.arange(len(gap_word)) - gap_word
    first = (place == 0) | (letters != np.roll(letters, 1))
    each = np.append(word, gap_word)
    skips = np.arange(len(each)) < len(word)
    return pa.record_batch([
        np.append(front(at, word), front(gap, gap_word)), np.append(back(at + 1, word), back(gap, gap_word)),
        batch["id"].take(pa.array(each)), batch["n"].take(pa.array(each)), pa.array(skips),
        pa.array(np.append(first, np.zeros(len(gap), bool)))],
        names=["front", "back", "id", "n", "skips", "meets"])


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for words (id, word, n) with a neighbour at one edit.

    ``best`` is (-n, id) of the commonest neighbour, the one with the least id on a tie.
    """
    entry = F.struct((-F.col("n")).alias("rank"), "id", "skips", "meets")
    pairs = words.select("id", "word", "n").mapInArrow(node_pairs, PAIR_SCHEMA).groupBy("front", "back").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")).where(F.size("entries") > 1)

    def near(one):
        return lambda other: (other.id != one.id) & ((one.skips & other.skips) | (one.meets & ~other.skips)
                                                     | (~one.skips & other.meets))

    found = pairs.select(F.explode(F.transform("entries", lambda one: F.struct(
        one.id.alias("id"), F.filter("entries", near(one)).alias("near")))).alias("found")).select("found.*")
    return found.where(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near").cast("bigint")).alias("n_near"),
        F.min(F.struct(F.col("near")[0].rank.alias("rank"), F.col("near")[0].id.alias("id"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root): the last word reached from each one by following its form.

    Forms are ten times commoner than their variants, so chains end, and every pass
    doubles the steps taken.
    """
    links = forms.select("id", F.col("form_id").alias("root"))
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(further, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        moved = not links.where("moved").isEmpty()
        links = links.select("id", "root")
        if not moved:
            return links


def variant_groups(counts: DataFrame) -> DataFrame:
    """The common form of every word of a table (word, n) of distinct words.

    Returns word, form (its commonest neighbour at one inserted, deleted or replaced
    letter, if at least ``COMMONER`` times as common), root (the end of the chain of
    forms, the word itself if it has none), n, n_near (neighbours) and form_n.
    """
    words = stored(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = words.select("id", "n").join(neighbours(words), "id")
    common = -F.col("best.rank") >= COMMONER * F.col("n")
    near = stored(near.select("id", "n_near", F.when(common, F.col("best.id")).alias("form_id"),
                              F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = _roots(near.where("form_id is not null"))
    names = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    root_names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    forms = near.join(roots, "id", "left").join(names, "form_id", "left").join(root_names, "root", "left")
    return words.join(forms.select("id", "form", "root_word", "n_near", "form_n"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")


def corpus_spelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the corpus's misspelt words with the common words they stand for."""
    return variant_groups(word_counts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
