"""Hand-worked cases for the missing-value rule, the split hash, metrics and dictionaries."""

import math

import pytest
from pyspark.sql import functions as F

from assocflow.functions.hashing import unit_hash
from assocflow.operators.dictionary import encode, fit_dictionaries
from assocflow.operators.joins import checked_broadcast
from assocflow.operators.clean import clean_associations
from assocflow.functions.missing import missing_flags


def test_missing_rule_text(spark):
    values = ["Unknown", "x N/A y", "", None, "NaN", " nan ", "unknown", "NR", "NA", "[NR]", "   "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(missing_flags(df, ["t"])).collect()]
    assert got == [True, True, True, True, True, True, False, False, False, False, False]


def test_missing_rule_numbers(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 0), (0.0, 2)], "x double, i int")
    got = [tuple(r) for r in df.select(missing_flags(df, ["x", "i"])).collect()]
    assert got == [(False, False), (True, True), (True, False), (False, False)]


def test_split_hash_matches_portable_value(spark):
    v = spark.range(1).select(unit_hash(F.lit("42:7")).alias("h")).first()["h"]
    assert v == 1409445407 / 2**32


def test_dictionary_order_and_ties(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "B", None]], "f string")
    d = {r["value"]: r["code"] for r in fit_dictionaries(df, ["f"]).collect()}
    assert d == {"c": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}


@pytest.mark.parametrize("small", [10, 1_000_000])
def test_dictionary_across_many_partitions(spark, small):
    # Made-up identifiers: counts 1..5 over many values, spread over many partitions.
    rows = [(f"id{i:05d}", ) for i in range(3000) for _ in range(1 + i % 5)] + [(f"x{i}", ) for i in range(7)]
    df = spark.createDataFrame(rows, "f string").repartition(13)
    d = fit_dictionaries(df.filter(F.col("f").startswith("id")), ["f"], small=small)
    got = sorted((r["code"], r["value"]) for r in d.collect())
    want = sorted(((-(1 + i % 5), f"id{i:05d}") for i in range(3000)))
    assert [v for _, v in got] == [v for _, v in want]
    assert [c for c, _ in got] == [float(i) for i in range(3000)]


def test_encode_large_dictionary_path_matches_broadcast_path(spark):
    # Made-up rows: one hot value held by a third of the rows, many rare ones, and NULLs.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"v{i % 700}")) for i in range(6000)]
    df = spark.createDataFrame(rows, "row_id long, f string")
    d = fit_dictionaries(df, ["f"])
    small = {r["row_id"]: r["f_index"] for r in encode(df, d, ["f"]).collect()}
    large = {r["row_id"]: r["f_index"] for r in encode(df, d, ["f"], limit=5).collect()}
    reserved = {r["row_id"]: r["f_index"] for r in encode(df, d, ["f"], limit=5, reserve_unseen=True).collect()}
    assert small == large
    assert small[0] == 0.0
    assert all(reserved[k] == (v if v is not None else 701.0) for k, v in small.items())


def test_texts_that_have_their_code_are_not_shuffled(spark):
    # Made-up rows: three fields with too many values for a broadcast, and one with few, which comes last.
    rows = spark.range(900).select("id", *[F.concat(F.lit(f), F.col("id") % n).alias(f) for f, n in (("f", 900), ("g", 800), ("h", 700), ("i", 3))])
    dictionary = fit_dictionaries(rows, ["f", "g", "h", "i"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        codes = encode(rows, dictionary, ["f", "g", "h", "i"], limit=10).select("id", "f_index", "g_index", "h_index", "i_index")
        plan = codes._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Project" in line and "_k#" in line and "_cold#" in line and " id#" in line.replace("[", " ")]
        texts = [sum(f" {f}#" in line.replace("[", " ") for f in "fghi") for line in joins]
        # The text that is looked up, and those that still await their code.
        assert sorted(texts) == [1, 2, 3], plan
        got = {r["id"]: tuple(r)[1:] for r in codes.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = encode(rows, dictionary, ["f", "g", "h", "i"]).select("id", "f_index", "g_index", "h_index", "i_index")
    assert got == {r["id"]: tuple(r)[1:] for r in plain.collect()}


def test_cleaning_keeps_smallest_id_and_nan_groups(spark):
    schema = (
        "association_id long, initial_sample_size string, snps string, p_value double, pvalue_mlog double, "
        "or_or_beta double, ci_95_text string, risk_allele_frequency string, context string, intergenic int, "
        "snp_id_current string, disease_trait string"
    )
    base = ("10 cases", "rs1", 1e-8, 8.0, float("nan"), "[1-2]", "NR", "", 0, "1", "Trait")
    rows = [(5,) + base, (3,) + base, (4,) + base[:-1] + ("trait ",), (6,) + base[:8] + (None,) + base[9:]]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r["row_id"], r["disease_trait"]) for r in clean_associations(df).collect())
    assert got == [(3, "Trait"), (4, "trait ")]


def test_range_ranked_dictionaries_of_several_fields(spark):
    # Made-up values: two fields whose dictionaries share partitions after range partitioning.
    rows = [(f"a{i % 400:03d}", f"b{(i * 7) % 250:03d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "f string, g string").repartition(9)
    got = {(r["field"], r["value"]): r["code"] for r in fit_dictionaries(df, ["f", "g"], small=5).collect()}
    want = {(r["field"], r["value"]): r["code"] for r in fit_dictionaries(df, ["f", "g"]).collect()}
    assert got == want and len(got) == 650


def test_cleaning_job_reports_counts_and_profiles(spark, sf0001, caplog):
    import logging

    from assocflow.plans import cleaning

    with caplog.at_level(logging.INFO, logger="assocflow"):
        rows = cleaning.association_cleaning_job(spark, sf0001)
    counts = cleaning.row_count_job(spark, sf0001).first()
    before = cleaning.missing_profile_job(spark, sf0001).first().asDict()
    after = cleaning.missing_profile_cleaned_job(spark, sf0001).first().asDict()
    text = " ".join(r.getMessage() for r in caplog.records)
    assert f"raw {counts['raw_rows']}, complete {counts['complete_rows']}, distinct {counts['distinct_rows']}" in text
    assert f"missing before {before}" in text and f"after {after}" in text
    assert rows.count() == counts["distinct_rows"]


def test_long_texts_count_as_many_rows_of_a_broadcast(spark):
    short = spark.createDataFrame([(i, "x", None) for i in range(9)], "k long, name string, tags array<string>")
    long = short.withColumn("name", F.repeat("name", 5000))
    assert [checked_broadcast(side, 10)[1] for side in (short, long, short.limit(0))] == [True, False, True]


def test_codes_of_long_values_do_not_depend_on_the_join(spark):
    # Made-up values: a frequent long one, a frequent short one and rare ones of both kinds.
    values = ["long" * 400] * 30 + ["s"] * 40 + [f"{'rare' * 300}{i % 10}" for i in range(20)] + [f"r{i}" for i in range(10)] + [None]
    rows = spark.createDataFrame(list(enumerate(values)), "row_id long, f string")
    dictionary = fit_dictionaries(rows, ["f"])
    plain, split = ({r["row_id"]: r["f_index"] for r in encode(rows, dictionary, ["f"], limit=n).collect()} for n in (1_000_000, 12))
    assert plain == split and len(plain) == len(values)
    assert plain[0] == 1.0 and plain[30] == 0.0 and plain[100] is None
