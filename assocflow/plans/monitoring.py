"""Reports that watch the export itself: studies that dominate it, trait spellings, late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.operators.profile import class_counts, class_share
from assocflow.plans.cleaning import CLASS_COUNTS_SQL
from assocflow.plans.preparation import associations, cleaned
from assocflow.schema import KEY, LABEL
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage

STUDY_SKEW_REPORT_SQL = """
SELECT study_accession, count(*) AS count, count(*) / (SELECT count(*) FROM associations) * 100 AS percentage
FROM associations GROUP BY study_accession
"""
TRAIT_SPELLING_VARIANTS_SQL = rf"""
WITH spelled AS (
  SELECT *, lower(upper(trim(regexp_replace(disease_trait, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g')))) AS same
  FROM ({CLASS_COUNTS_SQL}) WHERE disease_trait IS NOT NULL)
SELECT disease_trait, count,
       first_value(disease_trait) OVER (PARTITION BY same ORDER BY count DESC, disease_trait) AS trait,
       count(*) OVER (PARTITION BY same) AS spellings,
       CAST(sum(count) OVER (PARTITION BY same) AS BIGINT) AS trait_count
FROM spelled
"""
LATE_ARRIVAL_REPORT_SQL = """
WITH dated AS (
  SELECT delivered_on, date_added
  FROM association_deliveries
  JOIN (SELECT association_id, min(date_added_to_catalog) AS date_added FROM associations GROUP BY 1) USING (association_id)),
deliveries AS (
  SELECT DISTINCT delivered_on,
         (SELECT max(e.date_added) FROM dated e WHERE e.delivered_on < d.delivered_on) AS newest_before FROM dated d)
SELECT delivered_on, count(*) AS delivered_rows, newest_before, count(*) FILTER (date_added < newest_before) AS late_rows,
       coalesce(max(newest_before - date_added) FILTER (date_added < newest_before), 0)::INTEGER AS max_days_late
FROM dated JOIN deliveries USING (delivered_on) GROUP BY delivered_on, newest_before
"""


def study_skew_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every study and their percentage, to see a study that dominates the export."""
    return class_share(associations(spark, folder), "study_accession")


def spelling_key(text: Column) -> Column:
    """The same for texts that differ only by letter case or by the amount or kind of white space."""
    single_spaced = F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    # Upper case first: some letters have two lower-case forms.
    return F.lower(F.upper(single_spaced))


def spelling_variants(counts: DataFrame, label: str = LABEL) -> DataFrame:
    """For each value of ``counts`` (label, count): its group's commonest spelling, size and rows."""
    keyed = cut_lineage(counts.where(F.col(label).isNotNull()).withColumn("_key", spelling_key(F.col(label))), "spellings")
    groups = keyed.groupBy("_key").agg(
        F.min(F.struct((-F.col("count")).alias("less"), F.col(label).alias("trait"))).alias("_first"),
        F.count("*").alias("spellings"),
        F.sum("count").alias("trait_count"),
    )
    return keyed.join(groups, "_key").select(label, "count", F.col("_first.trait").alias("trait"), "spellings", "trait_count")


def trait_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned traits with the spellings that split one trait into several classes."""
    return spelling_variants(class_counts(cleaned(spark, folder)))


def late_arrivals(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Per delivery: rows dated before the newest row of all earlier deliveries, and by how much.

    Rows are first counted per delivery and date, so all later steps see a few rows a delivery.
    """
    dates = raw.groupBy(KEY).agg(F.min("date_added_to_catalog").alias("date_added"))
    days = deliveries.join(dates, KEY).groupBy("delivered_on", "date_added").agg(F.count("*").alias("n"))
    days = cut_lineage(days, "delivered-days")
    # One row a delivery: the running maximum needs no partitioning.
    earlier = Window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    newest = days.groupBy("delivered_on").agg(F.max("date_added").alias("newest"))
    before = newest.select("delivered_on", F.max("newest").over(earlier).alias("newest_before"))
    days_late = F.greatest(F.datediff("newest_before", "date_added"), F.lit(0))
    return (
        days.join(before, "delivered_on")
        .groupBy("delivered_on", "newest_before")
        .agg(
            F.sum("n").alias("delivered_rows"),
            F.sum(F.when(days_late > 0, F.col("n")).otherwise(0)).alias("late_rows"),
            F.max(days_late).alias("max_days_late"),
        )
        .select("delivered_on", "delivered_rows", "newest_before", "late_rows", "max_days_late")
    )


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each delivery that a watermark at the newest date seen before would have dropped."""
    return late_arrivals(read_table(spark, folder, "association_deliveries"), associations(spark, folder))
