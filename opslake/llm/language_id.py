"""Language identification by a sparse linear model on character n-grams.

A text's features are the TF-IDF weights of its hashed 1- to 3-character n-grams, in
lower case, with everything but letters read as a space. A multinomial logistic
regression is trained on them by follow-the-regularised-leader with L1 and L2
penalties, which leaves most weights at zero. A temperature fitted on rows kept
out of the training makes its scores match how often it is right.

The model is fitted on a bounded sample of labelled rows (``rows``, 3,000 unless said
otherwise), the ones with the smallest hashes of their doc_id. Predictions read
every text whole.

Odd input: a text that is null or has no letters is ``und`` with score 0, and so is
everything if no row is labelled. Repeated rows are predicted one by one. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.words import small_parts

DIMENSIONS = 1 << 16
SAMPLE_ROWS = 3_000
PIECE = 1 << 17
#: Features are relative frequencies, so they are scaled to be near one.
SCALE = 300.0
GAP = "  "


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram, one column per language, with IDF and temperature in it


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each character, the ids of the n-grams of each length that start there; and which are letters."""
    code = np.frombuffer((text.lower() + GAP).encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, np.uint32(32))
    ids, total = [], np.zeros(len(code) - 2, np.uint32)
    for n in range(3):
        total = (total + code[n:len(code) - 2 + n] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        ids.append((total * np.uint32(0x85EBCA6B)) >> np.uint32(16))
    return np.stack(ids), letter[:-2]


def _grouped(texts: list[str | None]) -> Iterator[tuple[list[int], list[int], str]]:
    """Texts joined up to a fixed size, as (rows, where each starts, joined text); long ones come in pieces."""
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            piece = text[at:at + PIECE].lower() + GAP
            rows.append(row)
            starts.append(size)
            parts.append(piece)
            size += len(piece)
            if size >= PIECE:
                yield rows, starts, "".join(parts)
                rows, starts, parts, size = [], [], [], 0
    if rows:
        yield rows, starts, "".join(parts)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's n-gram ids and their relative frequencies."""
    for batch in batches:
        out = []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            counts, letters = np.zeros(DIMENSIONS, np.int64), False
            for _, _, joined in _grouped([text]):
                ids, letter = _ngrams(joined)
                letters |= bool(letter.any())
                counts += np.bincount(ids.ravel(), minlength=DIMENSIONS)
            if letters:
                ids = np.flatnonzero(counts)
                out.append((lang, ids, (counts[ids] / counts.sum()).astype(np.float32)))
        lang, ids, part = zip(*out, strict=True) if out else ((), (), ())
        yield pa.record_batch([pa.array(lang, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                               pa.array(part, pa.list_(pa.float32()))], names=["lang", "ids", "part"])


def follow_regularised_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 4,
                              rate: float = 0.3, l1: float = 0.5, l2: float = 0.1) -> np.ndarray:
    """Weights (n-grams x classes) of a multinomial logistic regression with an elastic net."""
    z, n = np.zeros((DIMENSIONS, classes)), np.zeros((DIMENSIONS, classes))

    def weights(ids):
        pull = np.sign(z[ids]) * l1 - z[ids]
        return np.where(np.abs(z[ids]) > l1, pull / ((1 + np.sqrt(n[ids])) / rate + l2), 0)

    for turn in range(passes):
        for at in np.random.default_rng(turn).permutation(len(rows)):
            label, ids, x = rows[at]
            w = weights(ids)
            slope = softmax(x @ w)
            slope[label] -= 1
            g = x[:, None] * slope
            grown = n[ids] + g * g
            z[ids] += g - (np.sqrt(grown) - np.sqrt(n[ids])) / rate * w
            n[ids] = grown
    return weights(np.arange(DIMENSIONS))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """A model of the languages in (doc_id, lang, text), from at most ``rows`` rows or a few more at ties."""
    order = F.xxhash64("doc_id")
    labelled = labelled.where("lang IS NOT NULL")
    last = labelled.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).head()[0]
    found = [] if last is None else labelled.where(order <= last).select("lang", "text").mapInArrow(
        _features, "lang string, ids array<int>, part array<float>").toArrow().sort_by("lang").to_pylist()
    languages = sorted({r["lang"] for r in found})
    if not found:
        return Model([], np.zeros((DIMENSIONS, 0), np.float32))
    seen = np.bincount(np.concatenate([r["ids"] for r in found]), minlength=DIMENSIONS)
    idf = SCALE * np.log((1 + len(found)) / (1 + seen)) + SCALE / 10
    data = [(languages.index(r["lang"]), np.array(r["ids"]), np.array(r["part"]) * idf[r["ids"]]) for r in found]
    apart = data[::5] if len(data) >= 50 else []
    kept = [d for i, d in enumerate(data) if i % 5] if apart else data
    weights = follow_regularised_leader(kept, len(languages))
    heat = temperature([(label, x @ weights[ids]) for label, ids, x in apart]) if apart else 1.0
    return Model(languages, (weights * idf[:, None] / heat).astype(np.float32))


def temperature(scored: list[tuple[int, np.ndarray]]) -> float:
    """The divisor of the scores that makes the given labels most likely."""
    labels, scores = np.array([s[0] for s in scored]), np.stack([s[1] for s in scored])

    def loss(heat: float) -> float:
        return -np.log(softmax(scores / heat)[np.arange(len(labels)), labels] + 1e-12).mean()
    return min((math.exp(k / 8) for k in range(-16, 25)), key=loss)


def guesses(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its probability."""
    languages, weights = model
    total, size, letters = np.zeros((len(texts), len(languages))), np.zeros(len(texts)), np.zeros(len(texts), bool)
    for rows, starts, joined in _grouped(texts):
        ids, letter = _ngrams(joined)
        score = weights[ids[0]] + weights[ids[1]] + weights[ids[2]]
        np.add.at(total, rows, np.add.reduceat(score, starts, axis=0, dtype=np.float64))
        np.add.at(size, rows, np.diff([*starts, ids.shape[1]]) * 3)
        np.logical_or.at(letters, rows, np.logical_or.reduceat(letter, starts))
    if not languages or not texts:
        return ["und"] * len(texts), np.zeros(len(texts))
    chance = softmax(total / np.maximum(size, 1)[:, None])
    best = [languages[k] if ok else "und" for k, ok in zip(chance.argmax(axis=1), letters, strict=True)]
    return best, np.where(letters, chance.max(axis=1), 0.0)


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for each document; the score is the calibrated probability."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for whole in batches for p in small_parts(whole)):
            best, score = guesses(batch["text"].to_pylist(), shared.value)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(best, pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def in_known_language(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language is recognised with at least this score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for whole in batches for p in small_parts(whole)):
            best, score = guesses(batch["text"].to_pylist(), shared.value)
            yield batch.filter(pa.array([lang != "und" and s >= least for lang, s in zip(best, score, strict=True)],
                                        pa.bool_()))
    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document of the corpus, and mark those held out of the training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
