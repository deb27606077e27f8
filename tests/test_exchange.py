"""CSV hand-offs give back exactly the values that were written."""

import os

import pytest
from pyspark.sql import types as T

from assocflow.plans import exchange, featurization
from assocflow.plans.preparation import prepare
from assocflow.schema import SELECTED_FIELDS


def _same_rows(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_ingest_returns_the_export_unchanged(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "associations.parquet"))
    got = exchange.association_csv_ingest_job(spark, sf001)
    assert got.columns == raw.columns
    _same_rows(got.collect(), raw.collect())


def test_cleaned_export_round_trip(spark, sf001):
    from assocflow.plans.preparation import cleaned

    got = exchange.cleaned_csv_export_job(spark, sf001)
    want = cleaned(spark, sf001)
    assert got.columns == ["row_id"] + SELECTED_FIELDS
    _same_rows(got.collect(), want.collect())


def test_component_table_reload_is_bit_exact(spark, sf0001):
    written = featurization.association_components_job(spark, sf0001)
    direct = prepare(spark, sf0001, with_pca=True).components()
    _same_rows(written.collect(), direct.collect())


# Made up for the test: an export with its columns in another order, one more column, a repeated
# row and one without a required value.
EXPORT = """Disease/Trait,SNPS,EXTRA,P-VALUE,PVALUE_MLOG,OR or BETA,95% CI (TEXT),RISK ALLELE FREQUENCY,CONTEXT,INTERGENIC,SNP_ID_CURRENT,INITIAL SAMPLE SIZE
"Adult ""height"", cm",rs1,x,1.0E-8,8.0,0.25,[0.1-0.4],,intron,0,1,100 cases
"Adult ""height"", cm",rs1,y,1.0E-8,8.0,0.25,[0.1-0.4],,intron,0,1,100 cases
Weight,rs2,x,1.0E-9,9.0,,[0.1-0.4],0.3,intron,0,2,200 cases
Weight,rs3,x,1.0E-9,9.0,1.5,[0.1-0.4],0.3,intron,1,3,200 cases
"""


def test_downloaded_export_is_cleaned_by_its_headers(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    rows = exchange.clean_export_file(spark, str(tmp_path / "export.csv")).collect()
    assert len({r.row_id for r in rows}) == 2
    _same_rows(
        [tuple(r)[1:] for r in rows],
        [
            ("100 cases", "rs1", 1e-8, 8.0, 0.25, "[0.1-0.4]", None, "intron", 0, "1", 'Adult "height", cm'),
            ("200 cases", "rs3", 1e-9, 9.0, 1.5, "[0.1-0.4]", "0.3", "intron", 1, "3", "Weight"),
        ],
    )


def test_row_ids_do_not_depend_on_order(spark, tmp_path):
    header, *lines = EXPORT.splitlines()
    results = []
    for name, body in (("a", lines), ("b", lines[::-1])):
        (tmp_path / name).write_text("\n".join([header, *body]))
        results.append(exchange.clean_export_file(spark, str(tmp_path / name)).collect())
    _same_rows(*results)


def test_export_without_a_needed_header_is_refused(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT.replace("Disease/Trait", "Trait"))
    with pytest.raises(ValueError, match="disease/trait"):
        exchange.clean_export_file(spark, str(tmp_path / "export.csv"))
