"""Near copies against all pairs, and word hashes against plain splitting."""

import random
import re

import pyarrow as pa

from opslake.llm import words
from opslake.llm.ngram_join import linked_documents


def shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return [(i, len(sets[n]), least[label[n]]) for n, (i, _) in enumerate(rows)]


def made_up_rows():
    """Random words, chains of edited copies, shared passages, short and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 6)))
    passage, rows = [word() for _ in range(60)], []
    for _ in range(40):
        text = [word() for _ in range(rng.randrange(20, 200))]
        rows.append(text)
        for _ in range(rng.randrange(0, 6)):
            text = list(text)
            for _ in range(rng.randrange(0, 5)):
                text[rng.randrange(len(text))] = word()
            rows.append(text)
    rows += [passage + [word() for _ in range(rng.randrange(0, 40))] for _ in range(25)]
    texts = [" ".join(t) for t in rows] + ["A b c", "a  b\tC", "a b", "", None, " \n", "x", "X", "é É", "É é"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows], "doc_id bigint, text string, key int, gram string")
    assert sorted(map(tuple, linked_documents(docs.repartition(5)).collect())) == sorted(components(rows))
    assert linked_documents(docs.limit(0)).count() == 0


def test_documents_without_an_id_link_with_others(spark):
    """Made-up near copies, some without an id and some under one id."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (5, text + " end"), (7, text + " other end"), (7, "something else that links with nothing at all"),
            (None, "a b c d e f"), (9, " ".join(f"v{i}" for i in range(40)))]
    found = linked_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 56, 5), (5, 57, 5), (7, 58, 5), (7, 4, 7), (None, 2, None), (9, 36, 9)], key=str)


def test_words_of_long_texts_are_cut_at_white_space(monkeypatch):
    texts = ["one two  three", None, "x" * 70 + " tail", "", "a " * 90, "end"]
    whole = [w[o[i]:o[i + 1]].tolist() for _, w, o in words.word_hashes(pa.array(texts)) for i in range(len(o) - 1)]
    monkeypatch.setattr(words, "PIECE", 32)
    small = [w[o[i]:o[i + 1]].tolist() for _, w, o in words.word_hashes(pa.array(texts)) for i in range(len(o) - 1)]
    assert whole == small
    assert [len(x) for x in whole] == [len((t or "").split()) for t in texts]
    assert len({h for x in whole for h in x}) == len({w for t in texts for w in (t or "").split()})
