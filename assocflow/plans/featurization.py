"""Category dictionaries, feature vectors, scaling and principal components of the cleaned rows.

``*_SQL`` constants restate the exactly-defined results over a view named ``associations``.
Principal components have no SQL statement; the tests compare them with a dense
eigen-decomposition instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.operators import profile
from assocflow.operators.clean import select_fields
from assocflow.operators.diagnostics import pairwise_density, pairwise_quantile_density
from assocflow.operators.dictionary import encode, fit_dictionaries
from assocflow.operators.feature_chain import FeatureChain, FeatureChainModel
from assocflow.operators.features import explained_variance, vector_to_columns
from assocflow.operators.split import split_column
from assocflow.plans.cleaning import CLEANED_ROWS_SQL
from assocflow.plans.preparation import Prepared, cleaned, features_and_label, prepare
from assocflow.reporting import report
from assocflow.schema import CATEGORICAL_FIELDS, COMPONENTS_SCHEMA, LABEL, NUMERIC_FIELDS, ROW_ID
from assocflow.sources.csv_files import read_hand_off, write_csv_folder
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage, new_folder


def _dictionary_sql(source: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS value FROM {source} WHERE {f} IS NOT NULL" for f in CATEGORICAL_FIELDS
    )
    return f"""
SELECT field, value, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value) - 1 AS DOUBLE) AS code
FROM (SELECT field, value, count(*) AS count FROM ({parts}) GROUP BY field, value)"""


CATEGORY_DICTIONARIES_SQL = f"WITH cleaned AS ({CLEANED_ROWS_SQL}) {_dictionary_sql('cleaned')}"
STRING_INDEX_SQL = (
    f"WITH cleaned AS ({CLEANED_ROWS_SQL}), d AS ({_dictionary_sql('cleaned')}) "
    "SELECT value, count, code FROM d WHERE field = 'disease_trait'"
)
VARIANT_CODES_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}), d AS ({_dictionary_sql('cleaned')})
SELECT c.row_id, s.code AS snps_code, i.code AS snp_id_current_code
FROM cleaned c
LEFT JOIN (SELECT value, code FROM d WHERE field = 'snps') s ON c.snps = s.value
LEFT JOIN (SELECT value, code FROM d WHERE field = 'snp_id_current') i ON c.snp_id_current = i.value
"""
_TEST = "(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2)"
APPLY_STRING_INDEX_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}),
train AS (SELECT * FROM cleaned WHERE NOT {_TEST}),
test AS (SELECT * FROM cleaned WHERE {_TEST}),
d AS ({_dictionary_sql('train')}),
n AS (SELECT field, count(*) AS n FROM d GROUP BY field)
SELECT t.row_id, """ + ",\n       ".join(
    f"coalesce((SELECT code FROM d WHERE field = '{f}' AND value = t.{f}), "
    f"(SELECT CAST(coalesce(max(n), 0) AS DOUBLE) FROM n WHERE field = '{f}')) AS {f}_index"
    for f in CATEGORICAL_FIELDS
) + "\nFROM test t"


def _assembled_sql() -> str:
    joins = "\n".join(
        f"LEFT JOIN (SELECT value, code FROM d WHERE field = '{f}') d_{f} ON c.{f} = d_{f}.value" for f in CATEGORICAL_FIELDS
    )
    values = [f"CAST(c.{f} AS DOUBLE)" for f in NUMERIC_FIELDS] + [f"d_{f}.code" for f in CATEGORICAL_FIELDS]
    valid = " AND ".join(f"({v} IS NOT NULL AND NOT isnan({v}))" for v in values)
    return f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}), d AS ({_dictionary_sql('cleaned')})
SELECT c.row_id, c.disease_trait, [{', '.join(values)}] AS features
FROM cleaned c
{joins}
WHERE {valid}"""


ASSEMBLE_VECTOR_SQL = f"SELECT row_id, features FROM ({_assembled_sql()})"


def _scaled_sql() -> str:
    stats = ", ".join(f"min(features[{i}]) AS lo{i}, max(features[{i}]) AS hi{i}" for i in range(1, 12))
    elems = ", ".join(
        f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (features[{i}] - lo{i}) / (hi{i} - lo{i}) END" for i in range(1, 12)
    )
    return f"""
WITH a AS ({_assembled_sql()}), s AS (SELECT {stats} FROM a)
SELECT a.row_id, a.disease_trait, [{elems}] AS scaled FROM a, s"""


MINMAX_SCALE_SQL = f"SELECT row_id, scaled FROM ({_scaled_sql()})"
VECTOR_TO_COLUMNS_SQL = "SELECT row_id, " + ", ".join(f"scaled[{i}] AS x_{i}" for i in range(1, 12)) + f" FROM ({_scaled_sql()})"
FEATURES_AND_LABEL_SQL = f"SELECT row_id, scaled[1:10] AS features, disease_trait AS label FROM ({_scaled_sql()})"
PAIRWISE_DENSITY_SQL = (
    f"WITH c AS ({CLEANED_ROWS_SQL}), "
    "b AS (SELECT "
    + ", ".join(
        f"min(CASE WHEN NOT isnan({f}) THEN CAST({f} AS DOUBLE) END) AS lo_{f}, "
        f"max(CASE WHEN NOT isnan({f}) THEN CAST({f} AS DOUBLE) END) AS hi_{f}"
        for f in NUMERIC_FIELDS
    )
    + " FROM c), k AS (SELECT disease_trait, "
    + ", ".join(
        f"CASE WHEN {f} IS NULL OR isnan({f}) THEN NULL WHEN hi_{f} = lo_{f} THEN 0 "
        f"ELSE CAST(least(greatest(floor(10.0 * (CAST({f} AS DOUBLE) - lo_{f}) / (hi_{f} - lo_{f})), 0), 9) AS INTEGER) END AS b_{f}"
        for f in NUMERIC_FIELDS
    )
    + " FROM c, b), p AS ("
    + " UNION ALL ".join(
        f"SELECT disease_trait, '{fx}' AS field_x, '{fy}' AS field_y, b_{fx} AS bucket_x, b_{fy} AS bucket_y FROM k "
        f"WHERE b_{fx} IS NOT NULL AND b_{fy} IS NOT NULL"
        for i, fx in enumerate(NUMERIC_FIELDS)
        for fy in NUMERIC_FIELDS[i:]
    )
    + ") SELECT disease_trait, field_x, field_y, bucket_x, bucket_y, CAST(count(*) AS BIGINT) AS rows FROM p "
    "GROUP BY disease_trait, field_x, field_y, bucket_x, bucket_y"
)


def string_index_job(spark: SparkSession, folder: str, field: str = LABEL) -> DataFrame:
    """The frequency-rank dictionary of one text field of the cleaned rows."""
    d = fit_dictionaries(cleaned(spark, folder), [field])
    return d.select("value", "count", "code")


def category_dictionaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """All seven dictionaries of the cleaned rows, fitted in one pass."""
    return fit_dictionaries(cleaned(spark, folder), CATEGORICAL_FIELDS)


def variant_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-rank codes of each cleaned row's variant identifiers (dictionaries of any size)."""
    rows = cut_lineage(cleaned(spark, folder))
    fields = ["snps", "snp_id_current"]
    coded = encode(rows, fit_dictionaries(rows, fields), fields, suffix="_code")
    return coded.select(ROW_ID, "snps_code", "snp_id_current_code")


def apply_string_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows encoded with dictionaries fitted on training rows; unseen values get code n."""
    rows = cut_lineage(cleaned(spark, folder).withColumn("split", split_column()))
    dictionary = fit_dictionaries(rows.filter(F.col("split") == "train"), CATEGORICAL_FIELDS)
    coded = encode(rows.filter(F.col("split") == "test"), dictionary, CATEGORICAL_FIELDS, reserve_unseen=True)
    return coded.select(ROW_ID, *[f"{f}_index" for f in CATEGORICAL_FIELDS])


def assemble_vector_job(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and the 11-value feature vector of each cleaned row that has no NULL or NaN."""
    return prepare(spark, folder).assembled.select(ROW_ID, "features")


def minmax_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled vectors rescaled to [0, 1] per position."""
    return prepare(spark, folder).scaled.select(ROW_ID, "scaled")


def vector_to_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled vector widened to x_1..x_11."""
    return vector_to_columns(
        prepare(spark, folder).scaled, "scaled", [f"x_{i}" for i in range(1, 12)], [ROW_ID]
    )


def features_and_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, the ten non-trait scaled features and the trait text, on one row."""
    return features_and_label(prepare(spark, folder))


def _variance_table(spark: SparkSession, prepared: Prepared) -> DataFrame:
    ratios = explained_variance(spark, prepared.pca)
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ratios.withColumn("cumulative", F.sum("ratio").over(running))


def explained_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each principal component's share of the total variance of the scaled vectors."""
    return explained_variance(spark, prepare(spark, folder, with_pca=True).pca)


def cumulative_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of explained variance by component number."""
    return _variance_table(spark, prepare(spark, folder, with_pca=True))


def components_for_variance_job(spark: SparkSession, folder: str, target: float = 0.95) -> DataFrame:
    """Smallest number of components whose cumulative share reaches ``target`` (NULL if none)."""
    table = _variance_table(spark, prepare(spark, folder, with_pca=True))
    return table.agg(
        F.lit(target).alias("target"),
        F.min(F.when(F.col("cumulative") >= F.lit(target), F.col("component"))).cast("int").alias("components"),
    )


def pca_project_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every scaled vector projected onto all eleven principal components."""
    prepared = prepare(spark, folder, with_pca=True)
    return prepared.scaled.select(ROW_ID, *prepared.pca.projection("scaled"))


def pairwise_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trait, 10 x 10 bucket counts for every pair of numeric fields."""
    # The cleaned rows are read twice (bounds, then counts): written once instead of cleaned twice.
    return pairwise_density(cut_lineage(cleaned(spark, folder), "cleaned"), NUMERIC_FIELDS, LABEL, 10)


def pairwise_quantile_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trait, counts for every pair of numeric fields in buckets of nearly equal size."""
    return pairwise_quantile_density(cut_lineage(cleaned(spark, folder), "cleaned"), NUMERIC_FIELDS, LABEL, 10)


def fitted_feature_chain_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the feature chain on training rows, save it, reload it and apply it to every cleaned row."""
    rows = cut_lineage(cleaned(spark, folder).withColumn("split", split_column()))
    target = output or new_folder(spark, "feature-chain")
    FeatureChain().fit(rows.filter(F.col("split") == "train")).save(target)
    chain = FeatureChainModel.read().session(spark).load(target)
    return chain.transform(rows).select(ROW_ID, "split", *[f"pc_{i}" for i in range(1, 12)])


def association_components_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Preparation end to end, written as the headed-CSV component hand-off table.

    Missing profiles, the class report, explained variance and the 95% component count are
    computed and logged on the way, as the preparation report.
    """
    stats = profile.cleaning_profile(select_fields(read_table(spark, folder, "associations")))
    report(f"missing before {stats['before']}; after {stats['after']}")
    prepared = prepare(spark, folder, with_pca=True)
    shares = profile.class_share(prepared.cleaned)
    report(f"class report: {shares.count()} classes, largest {shares.orderBy(F.desc('count')).first().asDict()}")
    ratios = prepared.pca.explained_ratios()
    running, needed = 0.0, None
    for i, r in enumerate(ratios, start=1):
        running += r
        if needed is None and running >= 0.95:
            needed = i
    report(f"explained variance {ratios}; components for 95%: {needed}")
    target = output or new_folder(spark, "components")
    write_csv_folder(prepared.components(), target)
    return read_hand_off(spark, target, COMPONENTS_SCHEMA)
