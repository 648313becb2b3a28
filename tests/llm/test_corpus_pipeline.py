"""The stages one after another on small rows that the test makes up."""

import corpus_pipeline


def test_each_stage_decides(spark, tmp_path):
    english = [f"the house number {i} of the street and the garden with the {i * 7} trees and the {i} old " * 2 for i in range(30)]
    german = [f"das Haus und der Garten mit der Katze {i} und die {i * 3} alten Bäume der Straße " * 2 for i in range(30)]
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    rows = [(i, t, "en" if i < 30 else "de", "s") for i, t in enumerate(english + german)]
    rows += [(100, english[0], None, "s"), (101, long, "en", None), (102, long + " more", "en", None), (103, "12 34", None, "s"),
             (104, None, None, None), (None, "the old garden and the house", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
        left[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source"]
    assert not {103, 104} & left["language ID"] and {0, 30, 100, 101, None} <= left["language ID"]
    assert 100 not in left["exact dedup"] and 0 in left["exact dedup"]
    assert {101, 102} & left["n-gram Jaccard join"] == {101}
    assert left["source mixing"] < left["n-gram Jaccard join"]
    packed = corpus_pipeline.STAGES[4][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == left["source mixing"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_dedup_stages_decide_per_row(spark):
    """Repeated rows, and different texts under one doc_id; the texts are made up."""
    stages = dict(corpus_pipeline.STAGES)
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(1, "a  b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, text), (3, text + " x"), (3, other), (None, other + " y"), (None, "c"),
            (None, "c"), (None, None), (4, ""), (3, text + " z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.stored(stages["exact dedup"](spark, docs, ""))
    kept = [(r.doc_id, " ".join((r.text or "").split())) for r in once.collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, "a b"), (2, text), (3, text + " x"), (3, other), (None, other + " y"), (None, "c"), (4, ""), (3, text + " z")], key=str)
    last = stages["n-gram Jaccard join"](spark, once, "").collect()
    assert sorted(((r.doc_id, r.text.replace("  ", " ")) for r in last), key=str) == sorted(
        [(1, "a b"), (2, text), (3, other), (None, "c"), (4, "")], key=str)
