"""Raked rates against their targets, and the sample's shares."""

import numpy as np
import pytest

from opslake.llm.source_mixing import POWERS, cell_rates, corpus_mix, drawn_documents, fitted_rates


def test_rates_meet_all_margins():
    rng = np.random.default_rng(6)
    tokens = rng.integers(100, 1000, 24)
    margins = [np.repeat(np.arange(4), 6), np.tile(np.arange(6), 4)]
    targets = [np.array([0.2, 0.3, 0.2, 0.3]), np.full(6, 1 / 6)]
    rates = fitted_rates(tokens, margins, targets, 0.3)
    drawn = tokens * rates
    assert rates.min() >= 0 and rates.max() <= 1 and abs(drawn.sum() / tokens.sum() - 0.3) < 1e-3
    for margin, target in zip(margins, targets, strict=True):
        assert np.allclose(np.bincount(margin, drawn) / drawn.sum(), target, atol=1e-3)


def test_sample_follows_the_probabilities(spark, data_dir):
    rows = corpus_mix(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 1000
    expected, drawn = (sum(r.n_tokens * p(r) for r in rows) for p in (lambda r: r.probability, lambda r: r.drawn))
    assert abs(drawn / expected - 1) < 0.15


def test_odd_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s", 1), (None, None, None, None, 2), (3, "", "en", None, 3), (1, "a b", "en", "s", 1)],
                                 "doc_id bigint, text string, lang string, source string, topic int")
    got = drawn_documents(docs, 1.0)
    assert sorted(got.select("doc.topic").toPandas()["topic"]) == [1, 1, 2, 3]
    assert drawn_documents(docs.limit(0)).count() == 0


def test_every_source_of_many_meets_its_own_target(spark):
    rng = np.random.default_rng(7)
    rows = [(f"s{i}", lang, topic, int(rng.integers(50, 100)) * (100 if i % 2 else 1) * (50 if i < 60 else 1))
            for i in range(120) for lang in ("en", "de") for topic in "01"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens bigint")
    got = cells.join(cell_rates(cells, 0.01), ["source", "lang", "topic"]).toPandas()
    got["drawn"] = got["n_tokens"] * got["probability"]
    assert len(got) == len(rows) and got["probability"].between(0, 1).all()
    for name, power in POWERS.items():
        sums = got.groupby(name)[["n_tokens", "drawn"]].sum()
        target = sums["n_tokens"] ** power
        assert np.allclose(sums["drawn"] / sums["drawn"].sum(), target / target.sum(), rtol=1e-2)


def test_caller_sets_the_shares(spark):
    rng = np.random.default_rng(8)
    rows = [(s, lang, topic, int(rng.integers(1000, 5000)) * (20 if s == "web" else 1))
            for s in ("web", "books", "code", "news") for lang in ("en", "de") for topic in "01"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens bigint")
    got = cells.join(cell_rates(cells, 0.05, targets={"source": {"web": 0.3, "books": 0.5}, "lang": {"de": 0.6}}),
                     ["source", "lang", "topic"]).toPandas()
    got["drawn"] = got["n_tokens"] * got["probability"] / (got["n_tokens"] * got["probability"]).sum()
    by_source, by_lang = (got.groupby(m)["drawn"].sum() for m in ("source", "lang"))
    assert abs(by_source["web"] - 0.3) < 0.01 and abs(by_source["books"] - 0.5) < 0.01 and abs(by_lang["de"] - 0.6) < 0.01
    with pytest.warns(UserWarning, match="by source"):
        cell_rates(cells, 0.9, targets={"source": {"books": 0.9}})
    for wrong in ({"source": {"web": 0.8, "books": 0.3}}, {"source": {"web": -0.1}}, {"author": {}}):
        with pytest.raises(ValueError):
            cell_rates(cells, targets=wrong)


def test_topics_of_a_column(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 50, "en", "s", ["law", "art", None][i % 3]) for i in range(60)],
                                 "doc_id bigint, text string, lang string, source string, subject string")
    got = drawn_documents(docs, 0.2, {"topic": {"law": 0.8}}, "subject").toPandas()
    expected = (got["n_tokens"] * got["probability"]).groupby(got["topic"]).sum()
    assert set(expected.index) == {"law", "art", "(none)"} and abs(expected["law"] / expected.sum() - 0.8) < 0.01
