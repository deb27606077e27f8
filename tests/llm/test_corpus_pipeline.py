"""Pipeline stages on documents whose identifiers are missing, shared or repeated."""

import os
from collections import Counter

import corpus_pipeline
from assocflow.llm.mixing import mix_sources
from assocflow.llm.row_keys import with_row_keys
from assocflow.sources.tables import read_table
from assocflow.workdir import shared_root

SCHEMA = "doc_id long, text string, lang string, source string"


def _text(k, n=60):
    return " ".join(f"word{k}x{i}" for i in range(n))


# Made-up documents: two without doc_id, three texts under one doc_id, and a row that stands 40 times.
ROWS = [(None, _text(0), "en", "a"), (None, _text(1), "de", "a"), (7, _text(2), "en", "a"), (7, "12 34", "en", "a"), (7, _text(3), "de", "a")]
ROWS += [(8, _text(4), "en", "a")] * 40 + [(9, _text(5), "de", "a"), (None, "5 6", None, "a"), (2**63 - 1, _text(6), "de", "a")]
CLEAN = Counter({(r[0], r[1]): 1 for r in ROWS if "word" in r[1]})


def _held(docs):
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_every_distinct_row_has_its_own_key(spark):
    rows = with_row_keys(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(rows) == len(set(ROWS)) == len({r["row_key"] for r in rows})
    assert {r["row_key"] for r in rows if r["doc_id"] in (9, 2**63 - 1)} == {9, 2**63 - 1}
    again = with_row_keys(spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_stages_decide_on_rows_not_on_identifiers(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert _held(kept) == CLEAN
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert _held(kept) == CLEAN
    # A single source fills its target with one copy of each document.
    assert _held(corpus_pipeline.mix(spark, kept, "")) == CLEAN


def test_texts_stay_where_no_language_is_known(spark):
    unlabelled = spark.createDataFrame([(i, text, None, "a") for i, text in enumerate([_text(0), "12 34", None, "漢字"])], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, unlabelled, "").orderBy("doc_id").collect()] == [0, 3]


def test_stages_pass_on_columns_whose_names_clash(spark, sf0001, monkeypatch):
    """Every stage on odd rows with made-up extra columns, named like those that the stages work with."""
    names = ["row_key", "copies", "times", "score", "kept", "component_id", "lang_pred", "hash_"]
    extra = ", ".join(f"{name} int" for name in names)
    odd = [(*r, *[3] * len(names)) for r in ROWS + [(20, "", None, None), (21, None, "en", "b"), (22, "a b " * 9000, "en", "a")]]
    docs = spark.createDataFrame(odd, f"{SCHEMA}, {extra}")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    kept = docs.collect()
    assert {r["doc_id"] for r in kept} == {None, 7, 8, 9, 22, 2**63 - 1} and all(r["copies"] == 3 for r in kept)
    written = corpus_pipeline.write_tokens(spark, docs, sf0001).collect()
    assert len(written) == len(kept) and sorted(r["start"] for r in written)[0] == 0
    assert corpus_pipeline.keep_languages(spark, docs, sf0001, languages=["xx"]).count() == 0


def test_stages_on_an_empty_table(spark, sf0001):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0


def test_whole_run_equals_its_stages_and_leaves_only_what_it_needs(spark, sf0001):
    folder = shared_root(spark).removeprefix("file:") + "/assocflow"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = corpus_pipeline.run(spark, sf0001)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "source-mix" in left and "token-files" in left
    assert not left & {"language", "near-duplicates", "decontamination", "rejected", "mix-ranking", "mix-picks"}
    docs = read_table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = sorted(found.select(columns).collect())
    assert rows == sorted(docs.select(columns).collect()) and rows


def test_mixing_leaves_texts_where_they_lie(spark):
    """Copies are told from a few numbers for each source, so no whole text is shuffled, however many documents there are."""
    docs = spark.createDataFrame([(i, _text(i, 5 + i % 9), "en", "abc"[i % 3]) for i in range(90)], SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = corpus_pipeline.mix(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        found = Counter(r["doc_id"] for r in mixed.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
    assert found == {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
