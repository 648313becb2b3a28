"""Quality measures against plain counting, and policies and ablations over the ledger."""

import collections
import random
import re

from opslake.llm.quality_rules import ablations, passes, rule_ledger


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}))


def test_measures_match_plain_counting(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a b c d e", "a a a a a a a", "a b c d e " * 2, "é # x\x0b|\n\nsame\nsame \nsame",
             "𝒳y z" * 9, "A" * 100_000, "x y " * 30_000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "## ", "dd "]) for _ in range(rng.randrange(80))) for _ in range(80)]
    rows = list(enumerate(texts)) + [(0, "twice"), (0, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "w") for i, t in rows], "doc_id bigint, text string, words string")
    got = rule_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(i, *plain(t)) for i, t in rows], key=str)


def test_policies_only_compare_bits(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, good.replace("1", "#")), (4, good.upper() + " # | # | # |")],
                                 "doc_id bigint, text string")
    ledger = rule_ledger(docs)
    assert {r.doc_id for r in ledger.where(passes("base")).collect()} == {1, 3, 4}
    assert {r.doc_id for r in ledger.where(passes("strict")).collect()} == {1}
    counts = {r.rule: (r.failing, r.only_this) for r in ablations(ledger, "strict").collect()}
    assert counts["few_words"] == (1, 1) and counts["symbols"] == (2, 1) and counts["shouting"] == (1, 0)
