"""Exact copies against a plain grouping, and the digest index under growth and deletion."""

import hashlib
import random
import re

from opslake.llm.exact_dedup import DigestIndex, exact_duplicates, live_digests, text_digests


def digest(i):
    return hashlib.sha256(str(i).encode()).digest()


def test_index_grows_and_deletes():
    index, live, rng = DigestIndex(2), {}, random.Random(1)
    for step in range(6000):
        i = rng.randrange(900)
        if rng.random() < 0.3:
            assert index.delete(digest(i)) == (live.pop(digest(i), None) is not None)
        else:
            index.insert(digest(i), step, 0, 1)
            first, copies = live.get(digest(i), (step, 0))
            live[digest(i)] = (min(first, step), copies + 1)
    assert {d: (k, n) for d, k, _, n in index} == live
    assert all(index.find(digest(i)) is None for i in range(900) if digest(i) not in live)


ROWS = [(5, "a  b"), (3, "a\t\nb"), (4, "a b "), (9, None), (2, ""), (7, "é x"), (8, "é x"),
        (1, "long " * 50_000), (6, "long  " * 50_000), (3, "a\t\nb"), (None, "a b"), (None, "alone")]


def test_matches_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in ROWS],
                                 "doc_id bigint, text string, digest string, keep_id string")
    groups = {}
    for i, t in ROWS:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), at == ids.index(keep), hashlib.sha256(text.encode()).hexdigest()) for at, i in enumerate(ids)]
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_forgotten_digest_counts_as_new(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id bigint, text string")
    live = live_digests(text_digests(docs))
    gone = text_digests(docs.where("doc_id = 3")).select("digest")
    left = live_digests(text_digests(docs.limit(0)), live, gone)
    assert [(r.keep_id, r.copies) for r in left.collect()] == [(1, 2)]
