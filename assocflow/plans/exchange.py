"""CSV hand-off jobs: ingest of the raw export, export of the cleaned table, reload of components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from assocflow.operators.clean import drop_incomplete, number_rows
from assocflow.reporting import report
from assocflow.plans.featurization import association_components_job
from assocflow.plans.preparation import associations, cleaned
from assocflow.schema import ASSOCIATIONS_SCHEMA, CLEANED_SCHEMA, COMPONENTS_SCHEMA, EXPORT_HEADERS, SELECTED_FIELDS
from assocflow.sources.csv_files import read_by_header, read_csv_folder, read_hand_off, write_csv_folder
from assocflow.workdir import new_folder, store


def association_csv_ingest_job(spark: SparkSession, folder: str, csv_folder: str | None = None) -> DataFrame:
    """Load the raw export from headed CSV files under the declared 35-column schema.

    The export is first written as a CSV folder (the form in which it is delivered); then it is
    parsed with no inference, malformed rows are quarantined with their raw line, and the
    counts of rows read and rejected are reported.  The typed table returned is the parquet
    table written by the parse.
    """
    source = csv_folder or new_folder(spark, "export-csv")
    if csv_folder is None:
        write_csv_folder(associations(spark, folder), source)
    result = read_csv_folder(spark, source, ASSOCIATIONS_SCHEMA, multi_line=True)
    quarantine = new_folder(spark, "quarantine")
    result.quarantine.write.parquet(quarantine)
    report(f"csv ingest: read {result.rows_read}, rejected {result.rows_rejected}, quarantine at {quarantine}")
    return result.data


def clean_export_file(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Clean an export as it is downloaded: CSV files under its own headers, without an id column.

    The cleaned table is stored (under ``output`` or a fresh shared folder) for later jobs.
    """
    fields = T.StructType([ASSOCIATIONS_SCHEMA[name] for name in SELECTED_FIELDS])
    rows = drop_incomplete(read_by_header(spark, path, fields, EXPORT_HEADERS)).distinct()
    target = output or new_folder(spark, "cleaned")
    cleaned_rows = store(number_rows(rows), "cleaned", target)
    report(f"export file: cleaned table at {target}")
    return cleaned_rows


def cleaned_csv_export_job(spark: SparkSession, folder: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the cleaned rows as a headed CSV folder (row_id first) and read them back typed."""
    target = output or new_folder(spark, "cleaned-csv")
    write_csv_folder(cleaned(spark, folder), target, overwrite=overwrite)
    return read_hand_off(spark, target, CLEANED_SCHEMA)


def feature_table_reload_job(spark: SparkSession, folder: str, components_folder: str | None = None) -> DataFrame:
    """Read the component hand-off table back with declared types.

    With no folder given, the preparation job writes one first.
    """
    if components_folder is None:
        components_folder = new_folder(spark, "components")
        association_components_job(spark, folder, components_folder)
    return read_hand_off(spark, components_folder, COMPONENTS_SCHEMA)
