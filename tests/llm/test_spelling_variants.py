"""Spelling variants against all pairs of words."""

import random
import re
import zlib
from collections import Counter

from opslake.llm.spelling_variants import variant_groups, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_matches_all_pairs(spark):
    """Made-up words over few letters, so that many lie one edit apart; some repeat letters."""
    rng = random.Random(4)
    counts = {}
    for _ in range(60):
        word = [rng.choice("abé÷") for _ in range(rng.randrange(7, 11))]
        for _ in range(8):
            counts["".join(word)] = int(10 ** rng.uniform(0.4, 5))
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "aa"])
    counts |= {"a" * n: 10 ** (n % 5 + 1) for n in range(7, 14)} | {"z" * 3000: 5, "z" * 3001: 900}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert sorted(map(tuple, variant_groups(table).collect()), key=str) == sorted(expected(counts), key=str)


def test_counts_words_of_whole_texts(spark):
    texts = [(1, "Straße STRASSE strasse, Überall überall"), (2, None), (3, ""), (4, "étendue étendue x2abcdefgh abcdefgh"),
             (5, "wonderful " * 40), (6, "wonderful wonderfully wonderfully"), (6, "wonderful wonderfully wonderfully")]
    texts += [(i, "considerable neighbour Neighbour") for i in range(10, 90)]
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{doc_id}:{run}".encode())
            if drawn % 31 == 0:
                run = run[:drawn % len(run)] + run[drawn % len(run) + 1:]
            counts[run] += 1
    found = word_counts(spark.createDataFrame([(*t, "x") for t in texts], "doc_id bigint, text string, n string").repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted((w, n) for w, n in counts.items() if len(w) >= 7 and n >= 2)


def test_empty_table(spark):
    assert variant_groups(word_counts(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
