"""Learned operators: accuracy on the held-out fifth, and defined results for odd rows."""

import pytest

from assocflow.llm.language import identify_languages, languages_job, train_languages
from assocflow.llm.toxicity import score_toxicity, train_toxicity
from assocflow.sources.tables import read_table

# Made-up odd texts: null, empty, no letter, letters of another script.
ODD = [(1, None), (2, ""), (3, "12 + 3 — !"), (4, "漢字")]


def test_languages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = languages_job(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    right, rows = found.where("lang = lang_pred").count(), found.count()
    assert right / rows > 0.95
    odd = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(ODD, "doc_id long, text string"), train_languages(docs)).collect()}
    assert [odd[i]["lang_pred"] == "und" for i in (1, 2, 3, 4)] == [True, True, True, False]


def test_a_rare_language_is_learned_from_a_large_table(spark):
    # Made-up languages: five documents of the third among 200,000 of the others.
    lang = "CASE WHEN id % 40000 = 7 THEN 'cc' WHEN id % 2 = 0 THEN 'aa' ELSE 'bb' END"
    text = "CASE lang WHEN 'aa' THEN 'balo bami bunata' WHEN 'bb' THEN 'kerit kestor kilin' ELSE 'zhuvo zhyxa zhowu' END"
    docs = spark.range(200_000).selectExpr("id AS doc_id", f"{lang} AS lang").selectExpr("*", f"{text} AS text")
    some = docs.where("lang = 'cc' OR doc_id < 20")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(some, train_languages(docs)).collect()}
    assert found == {r["doc_id"]: r["lang"] for r in some.collect()} and len(found) == 24


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up documents in which one word marks a toxic sentence.
    def text(i):
        return f"The day was calm {i}. " + ("You are such a blockhead today. " if i % 4 == 0 else "") + "We went home."

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = score_toxicity(docs, model).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in rows if r["held_out"]) == sum(r["held_out"] for r in rows)
    blamed = {s["text"] for r in rows for s in r["offending"]}
    assert blamed == {"You are such a blockhead today"}
    odd = score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] < 0.5 for r in odd)
    assert odd[0]["score"] == pytest.approx(0)
