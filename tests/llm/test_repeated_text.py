"""Repeated passages against every window of every text, and the interval scan against all substrings."""

import hashlib
import os
import random
from collections import Counter

from opslake.llm import repeated_text
from opslake.llm.repeated_text import SIZE, SuffixArray, repeat_groups, without_repeats


def expected(rows):
    """Each row's digest with the repeated bytes removed, by trying every window."""
    first = {}
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    texts = [(d, (t or "").encode()) for d, t in rows]
    for doc_id, text in texts:
        for i in range(len(text) - SIZE + 1):
            window = text[i:i + SIZE]
            first[window] = min(first.get(window, float("inf")), rank(doc_id))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - SIZE + 1):
            if first[text[i:i + SIZE]] < rank(doc_id):
                gone[i:i + SIZE] = b"\1" * SIZE
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not p for p, g in zip(b"\0" + gone, gone))
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows():
    """Random texts that share passages of about the least length, copies, runs and odd rows."""
    rng = random.Random(11)
    word = lambda n: "".join(rng.choice("abé \n\0") for _ in range(n))
    passages = [word(n) for n in (30, 49, 50, 51, 60, 90, 300)]
    rows = []
    for i in range(150):
        rows.append((i, "".join(rng.choice(passages)[rng.randrange(0, 9):] if rng.random() < 0.5 else
                                word(rng.randrange(1, 80)) for _ in range(rng.randrange(0, 9)))))
    rows += [(i + 200, rows[i][1]) for i in range(0, 150, 7)]
    rows += [(300, "a" * 400), (301, "a" * 130), (302, "xa" * 90), (303, None), (304, ""), (None, passages[-1]),
             (None, passages[-1] + "!"), (5, rows[9][1]), (5, rows[5][1]), (5, passages[-1] + "?" + word(80)),
             (-3, passages[-2])]
    rng.shuffle(rows)
    return rows


def by_row(rows):
    return sorted(rows, key=str)


def test_matches_every_window(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, places string")
    found = without_repeats(documents.repartition(5)).collect()
    assert by_row(map(tuple, found)) == by_row(expected(rows))


def test_small_runs_give_the_same(monkeypatch):
    rows = [(d, t) for d, t in made_up_rows() if d is not None]
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(repeated_text, "RUN", 700)
    monkeypatch.setattr(repeated_text, "PIECE", 256)
    monkeypatch.setattr(repeated_text, "CHUNK", 20)
    batch = pa.record_batch({"doc_id": [d for d, _ in rows], "tag": list(range(len(rows))), "text": [t for _, t in rows]})
    dealt = [b for b in repeated_text._dealer(3)([batch])]
    gone = [np.zeros(len((t or "").encode()), bool) for _, t in rows]
    for shard in range(3):
        part = [b.filter(pa.array([s == shard for s in b["shard"].to_pylist()])) for b in dealt]
        for found in repeated_text._later_places(part):
            for tag, places in zip(found["tag"].to_pylist(), found["places"].to_pylist(), strict=True):
                for a, b in np.frombuffer(places, "<i8").reshape(-1, 2):
                    gone[tag][a:b] = True
    assert [int(g.sum()) for g in gone] == [removed for _, _, removed, _, _ in expected(rows)]


def test_intervals_are_the_maximal_repeats():
    """Each repeat with all its places; ends of a stretch count as different bytes."""
    rng = random.Random(5)
    base = [bytes(rng.choice(b"ab") for _ in range(SIZE + 20)) for _ in range(3)]
    texts = [rng.choice(base)[rng.randrange(0, 12):] + os.urandom(3) for _ in range(20)]
    array = SuffixArray(texts)
    found = {}
    for length, begin, end in array.repeats():
        places = list(zip(array.text[begin:end].tolist(), array.place[begin:end].tolist(), strict=True))
        repeat = {texts[t][p:p + length] for t, p in places}
        assert len(repeat) == 1
        found[repeat.pop()] = sorted(places)
    wanted = {}
    for t, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + SIZE, len(text) + 1):
                wanted.setdefault(text[i:j], []).append((t, i))
    maximal = {}
    for repeat, places in wanted.items():
        left = {texts[t][p - 1] if p else ("edge", t) for t, p in places}
        right = {texts[t][p + len(repeat)] if p + len(repeat) < len(texts[t]) else ("edge", t) for t, p in places}
        if len(places) > 1 and len(left) > 1 and len(right) > 1:
            maximal[repeat] = sorted(places)
    assert found == maximal


def test_groups_hold_all_occurrences(spark):
    rows = [(d, t) for d, t in made_up_rows() if d is not None and d >= 0 and d != 5]
    groups = {}
    for row in repeat_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect():
        groups.setdefault((row.repeat, row.n_bytes), set()).add((row.doc_id, row.start))
    texts, covered = {d: (t or "").encode() for d, t in rows}, {}
    for (_, size), places in groups.items():
        repeat = {texts[d][s:s + size] for d, s in places}
        assert len(repeat) == 1 and len(places) > 1
        text = repeat.pop()
        assert places == {(d, i) for d, t in texts.items() for i in range(len(t)) if t.startswith(text, i)}
        for d, s in places:
            covered.setdefault(d, set()).update(range(s, s + size))
    windows = Counter(t[i:i + SIZE] for t in texts.values() for i in range(len(t) - SIZE + 1))
    for d, t in texts.items():
        wanted = {i + k for i in range(len(t) - SIZE + 1) if windows[t[i:i + SIZE]] > 1 for k in range(SIZE)}
        assert covered.get(d, set()) == wanted


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
