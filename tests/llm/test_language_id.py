"""Held-out accuracy of language identification, and texts without a language."""

from opslake.llm.language_id import document_languages, fit, predict


def test_accuracy_on_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang", "n_chars")
    rows = document_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id").where("held_out AND n_chars > 100").collect()
    assert len(rows) > 200
    right = sum(r.lang == r.lang_pred for r in rows) / len(rows)
    assert right > 0.97
    assert abs(sum(r.score for r in rows) / len(rows) - right) < 0.05


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
                                  (4, " 12 !?", None), (5, "", "de"), (6, "\U0001f600 \U0001f680", "en"), (None, "the dog", None)],
                                 "doc_id bigint, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, fit(docs)).collect()}
    assert {got[i] for i in (3, 4, 5, 6)} == {("und", 0.0)} and all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), fit(docs)).count() == 0
