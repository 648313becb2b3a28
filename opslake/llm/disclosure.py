"""Find personal data, and the words around it that give it away.

Patterns find emails, IP addresses, card and phone numbers; each different value is a
protected entity. A word may reveal an entity without matching any pattern: a name
or a login that turns up wherever the number does. The corpus tells how strongly:
with p(e) the chance that a word stands near entity e, and p(e|w) the same chance for
word w, the word discloses log(p(e|w) / p(e)) of the entity's -log p(e) bits. Words that
disclose more than ``DISCLOSED`` of them are spans to remove as well, wherever they stand
in the corpus.

Small counts prove little, so p(e|w) is the lower end of its confidence interval (Wilson's,
one-sided 95 %). The first meeting of a word and an entity only makes them a pair to
judge; the further ones are the trials. Two surroundings can thus be enough for a rare
word, and one never is: any word may stand beside a number once.

A word is near an entity if it is among the ``NEAR`` words before or after it. Words are
compared in lower case by 64-bit hashes. Copies of one passage count as one surrounding,
and the word's other occurrences are scaled down alike.

Odd input: null and empty texts have no spans. Repeated rows are searched one by one.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.words import word_hashes
from opslake.sources.scratch import stored

NEAR, DISCLOSED, Z = 4, 0.8, 1.645
KINDS = ("email", "ip", "card", "phone")
#: Word hashes are first compared by so many of their bits, in a table of 8 MB whatever the number of words.
FILTER_BITS = 26

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ sign outwards, so long words cost no more than short ones."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str) -> dict[str, list[Span]]:
    """The spans of each kind, in order."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _hash(values: list[str]) -> list[int]:
    """Word hashes of single words, as the corpus counts use them."""
    return [int(h) for _, found, _ in word_hashes(pa.array(values, pa.string()), lower=True) for h in found.view(np.int64)]


def _uncovered(words: list[Span], spans: dict[str, list[Span]]) -> list[bool]:
    """Whether each word stands clear of all entities."""
    taken = sorted(span for found in spans.values() for span in found)
    return [not ((i := bisect_left(taken, (b, 0))) > 0 and taken[i - 1][1] > a) for a, b in words]


def _near(text: str, spans: dict[str, list[Span]]) -> Iterator[tuple[int, int, int]]:
    """Entity, word and a number for the whole surrounding, for each word around each entity."""
    entities = [(text[a:b].lower(), a, b) for found in spans.values() for a, b in found]
    words = [m.span() for m in _WORD.finditer(text)] if entities else []
    starts, ends, clear = [a for a, _ in words], [b for _, b in words], _uncovered(words, spans)
    for value, begin, end in entities:
        before, after = bisect_right(ends, begin), bisect_left(starts, end)
        around = [i for i in (*range(max(0, before - NEAR), before), *range(after, min(after + NEAR, len(words)))) if clear[i]]
        if around:
            hashes = _hash([text[slice(*words[i])] for i in around])
            entity = int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            place = hash(tuple(hashes))
            yield from ((entity, h, place) for h in hashes)


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for text in batch["text"] if text.is_valid for row in _near(text.as_py(), personal_data(text.as_py()))]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else ([], [], []))],
                              names=["entity", "word", "surrounding"])


def _filter(words: DataFrame) -> np.ndarray:
    """A table with a bit set for each word, by the last bits of its hash."""
    bit = F.col("word").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for bucket, bits in (words.groupBy(F.bitmap_bucket_number(bit))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()):
        table[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _may_hold(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each word may be one of those in a filter table."""
    bit = words & np.uint64((1 << FILTER_BITS) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


WORDS_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("word", "start", "end")]))


def _search(table: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the patterns of each text, and the places of words that may be in a filter table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            spans = [personal_data(text) for text in texts]
            words: list[list[dict]] = [[] for _ in texts]
            for first, hashes, offsets in word_hashes(batch["text"], lower=True):
                at = np.flatnonzero(_may_hold(table, hashes))
                rows = np.searchsorted(offsets, at, "right") - 1
                for row in np.unique(rows).tolist():
                    found = at[rows == row]
                    places = [m.span() for m in _WORD.finditer(texts[first + row])]
                    places = [places[i] for i in (found - offsets[row]).tolist()]
                    clear = _uncovered(places, spans[first + row])
                    words[first + row] = [{"word": h, "start": a, "end": b} for h, (a, b), free
                                          in zip(hashes[found].view(np.int64).tolist(), places, clear, strict=True) if free]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()),
                                   *(pa.array([len(s[k]) for s in spans], pa.int64()) for k in KINDS),
                                   pa.array([",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in s[k]) for s in spans], pa.string()),
                                   pa.array(words, WORDS_TYPE)],
                                  names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "words"])
    return run


def _word_counts(table: np.ndarray | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count each word of a batch, or only those that may be in a filter table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in word_hashes(batch["text"], lower=True):
                words = words if table is None else words[_may_hold(table, words)]
                word, count = np.unique(words.view(np.int64), return_counts=True)
                yield pa.record_batch([word, count], names=["word", "n"])
    return run


def lower_bound(hits: Column, trials: Column) -> Column:
    """The lower end of the confidence interval of a chance that came true in ``hits`` of ``trials``."""
    p, z2 = hits / trials, Z * Z
    return (p + z2 / (2 * trials) - Z * F.sqrt(p * (1 - p) / trials + z2 / (4 * trials * trials))) / (1 + z2 / trials)


def revealing_words(documents: DataFrame, near: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """(entity, word, disclosure) of the words that give an entity away.

    ``near``: entity, word and surrounding for each word that stands near an entity.
    """
    times = near.groupBy("entity", "word", "surrounding").agg(F.count("*").alias("n"))
    pairs = times.groupBy("entity", "word").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    again = stored(pairs.where("contexts > 1"))
    if again.isEmpty():
        return again.select("entity", "word", F.lit(0.0).alias("disclosure"))
    counts = documents.select("text").mapInArrow(_word_counts(_filter(again)), "word bigint, n bigint")
    total = documents.select("text").mapInArrow(_word_counts(), "word bigint, n bigint").agg(F.sum("n")).head()[0]
    of_word = counts.groupBy("word").agg(F.sum("n").alias("of_word"))
    of_entity = near.groupBy("entity").agg(F.count("*").alias("of_entity"))
    surprise = F.log(F.lit(total) / F.col("of_entity"))
    trials = F.col("contexts") * F.greatest(F.col("of_word") / F.col("together"), F.lit(1.0)) - 1
    gained = F.log(lower_bound(F.col("contexts") - 1, trials)) + surprise
    return (again.join(of_word, "word").join(of_entity, "entity")
            .select("entity", "word", F.when(surprise > 0, gained / surprise).alias("disclosure")).where(F.col("disclosure") >= disclosed))


def find_disclosures(documents: DataFrame) -> DataFrame:
    """Counts per kind, the pattern spans (``base``) and all ``spans`` of each document.

    Spans read kind:start:end, in code points, joined by commas; revealing words have
    the kind ``term``.
    """
    near = stored(documents.select("text").mapInArrow(_near_words, "entity bigint, word bigint, surrounding bigint"))
    revealing = stored(revealing_words(documents, near).select("word").distinct())
    found = stored(documents.select("doc_id", "text").mapInArrow(
        _search(_filter(revealing)), "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS)
        + ", base string, words array<struct<word: bigint, start: bigint, end: bigint>>")
        .withColumn("row", F.monotonically_increasing_id()))
    terms = (found.select("row", F.explode("words").alias("w")).select("row", "w.*").join(revealing, "word", "left_semi")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("terms")))
    joined: Column = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")),
                                 F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t.start, t.end)))
    return found.join(terms, "row", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base", joined.alias("spans"))


def sanitised(text: str, spans: str) -> str:
    """``text`` with entities generalised to their kind and revealing words removed."""
    parts, at = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if end > at:
            parts += [text[at:max(at, start)], "" if kind == "term" else f"[{kind}]"]
            at = end
    return "".join([*parts, text[at:]])


def personal_data_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data in every document of the corpus, so that it can be taken out."""
    found = find_disclosures(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
