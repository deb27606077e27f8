"""Reports that look at variants across studies and traits: leads, pooled effects, shared causes, cohorts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.operators.features import principal_components, wide_covariance
from assocflow.operators.joins import lookup_join
from assocflow.operators.loci import thin
from assocflow.plans.preparation import associations
from assocflow.reporting import report
from assocflow.schema import KEY
from assocflow.workdir import cut_lineage

LEAD_DISTANCE = 500_000
#: The width of a 95% confidence interval in standard errors.
INTERVAL_WIDTH = 3.92


def _strongest() -> Column:
    """Orders associations by significance: NaN and NULL last, ties to the smallest id."""
    strength = F.when(~F.isnan("pvalue_mlog"), F.col("pvalue_mlog"))
    return F.struct(strength.alias("strength"), (-F.col(KEY)).alias("minus_id"), F.col("pvalue_mlog"))


def lead_associations(rows: DataFrame, distance: int = LEAD_DISTANCE) -> DataFrame:
    """One association per trait and locus: the most significant one within ``distance`` bases.

    Rows without trait, chromosome or a single position (pairs and haplotypes have several) are
    left out, and copies of one association count once.
    """
    position = F.when(F.col("chr_pos").rlike(r"^[0-9]+\z"), F.expr("try_cast(chr_pos AS bigint)"))
    placed = (
        rows.select(KEY, "disease_trait", "chr_id", position.alias("position"), "pvalue_mlog")
        .where("disease_trait IS NOT NULL AND chr_id IS NOT NULL AND position IS NOT NULL")
        .dropDuplicates([KEY])
    )
    leads = thin(placed, ["disease_trait", "chr_id"], "position", _strongest(), distance)
    return leads.select(
        (-F.col("priority.minus_id")).alias(KEY), "disease_trait", "chr_id", "position", "priority.pvalue_mlog", "members"
    )


def lead_associations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Thin each trait's associations to leads, so that one signal doesn't enter modelling many times."""
    return lead_associations(associations(spark, folder))


POOLED_EFFECTS_SQL = r"""
WITH parsed AS (
  SELECT DISTINCT association_id, strongest_snp_risk_allele, mapped_trait, study_accession, pvalue_mlog, or_or_beta AS b,
         regexp_extract(ci_95_text, '(?s)^\[(-?[0-9]+(?:\.[0-9]+)?)-(-?[0-9]+(?:\.[0-9]+)?)\](.*)$', ['lo', 'hi', 'rest']) AS ci
  FROM associations
  WHERE regexp_matches(ci_95_text, '(?s)^\[-?[0-9]+(?:\.[0-9]+)?--?[0-9]+(?:\.[0-9]+)?\]') AND isfinite(or_or_beta)
    AND mapped_trait IS NOT NULL AND strongest_snp_risk_allele NOT LIKE '%?%'
), ends AS (
  SELECT *, CAST(ci.lo AS DOUBLE) AS lo, CAST(ci.hi AS DOUBLE) AS hi, ci.rest AS rest FROM parsed
), effects AS (
  SELECT *, 'odds ratio' AS unit, ln(b) AS e, (ln(hi) - ln(lo)) / 3.92 AS s FROM ends WHERE rest = '' AND lo > 0 AND lo < hi AND b > 0
  UNION ALL
  SELECT *, trim(regexp_replace(rest, ' (in|de)crease$', '')), CASE WHEN rest LIKE '% decrease' THEN -b ELSE b END, (hi - lo) / 3.92
  FROM ends WHERE lo < hi AND (rest LIKE '% increase' OR rest LIKE '% decrease')
), strongest AS (
  SELECT strongest_snp_risk_allele AS a, mapped_trait AS t, unit AS u, e, 1 / (s * s) AS w FROM effects
  QUALIFY row_number() OVER (PARTITION BY a, t, u, study_accession
                             ORDER BY isnan(pvalue_mlog), pvalue_mlog DESC, association_id) = 1
), pooled AS (
  SELECT *, sum(w * e) OVER g / sum(w) OVER g AS effect FROM strongest WINDOW g AS (PARTITION BY a, t, u)
), summed AS (
  SELECT a, t, u, count(*) AS k, any_value(effect) AS effect, 1 / sqrt(sum(w)) AS se, sum(w * (e - effect) * (e - effect)) AS q
  FROM pooled GROUP BY a, t, u
)
SELECT a AS strongest_snp_risk_allele, t AS mapped_trait, u AS unit, k AS studies, effect, se,
       CASE WHEN q = 0 THEN 0 ELSE greatest(0, 1 - (k - 1) / q) END AS i2
FROM summed WHERE k >= 2
"""


def pooled_effects(rows: DataFrame) -> DataFrame:
    """Inverse-variance pooled effect of each risk allele on each trait, over two studies or more.

    The confidence interval gives the unit and the standard error; odds ratios are pooled as
    logarithms.  A study enters with its most significant association.  ``i2`` is the share of
    the studies' disagreement that chance does not explain.
    """
    number = r"-?[0-9]+(?:\.[0-9]+)?"
    interval = rf"(?s)^\[({number})-({number})\](.*)\z"
    lo, hi, rest = (F.regexp_extract("ci_95_text", interval, i) for i in (1, 2, 3))
    beta = F.col("or_or_beta")
    parsed = rows.where(
        F.col("ci_95_text").rlike(interval)
        & (F.abs(beta) < float("inf"))
        & F.col("mapped_trait").isNotNull()
        & ~F.col("strongest_snp_risk_allele").contains("?")
    ).withColumns({"lo": lo.cast("double"), "hi": hi.cast("double"), "rest": rest})
    ratio, falling = F.col("rest") == "", F.col("rest").endswith(" decrease")
    change = falling | F.col("rest").endswith(" increase")
    able = (F.col("lo") < F.col("hi")) & ((ratio & (F.col("lo") > 0) & (beta > 0)) | change)
    # NULL where a logarithm does not exist, as in rows that are measured in other units.
    logs = F.when(F.col("lo") > 0, F.ln("hi") - F.ln("lo"))
    effects = parsed.where(able).select(
        "strongest_snp_risk_allele",
        "mapped_trait",
        F.when(ratio, "odds ratio").otherwise(F.trim(F.regexp_replace("rest", r" (in|de)crease\z", ""))).alias("unit"),
        "study_accession",
        _strongest().alias("order"),
        F.when(ratio, F.ln(beta)).when(falling, -beta).otherwise(beta).alias("e"),
        (F.when(ratio, logs).otherwise(F.col("hi") - F.col("lo")) / INTERVAL_WIDTH).alias("s"),
    )
    group = ["strongest_snp_risk_allele", "mapped_trait", "unit"]
    studies = effects.groupBy(*group, "study_accession").agg(F.max_by(F.struct("e", "s"), "order").alias("of"))
    studies = studies.select(*group, "of.e", (1 / (F.col("of.s") * F.col("of.s"))).alias("w"))
    whole = Window.partitionBy(*group)
    pooled = studies.withColumn("effect", F.sum(F.col("w") * F.col("e")).over(whole) / F.sum("w").over(whole))
    off = F.col("e") - F.col("effect")
    summed = pooled.groupBy(*group).agg(
        F.count("*").alias("studies"),
        F.first("effect").alias("effect"),
        (1 / F.sqrt(F.sum("w"))).alias("se"),
        F.sum(F.col("w") * off * off).alias("q"),
    )
    unexplained = F.when(F.col("q") == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("studies") - 1, F.col("q"))))
    return summed.where("studies >= 2").select(*group, "studies", "effect", "se", unexplained.alias("i2"))


def pooled_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pool what several studies report for one risk allele and trait, and show how far they disagree."""
    return pooled_effects(associations(spark, folder))


SHARED_VARIANT_TRAITS_SQL = """
WITH linked AS (SELECT DISTINCT snps, mapped_trait FROM associations WHERE mapped_trait IS NOT NULL),
sizes AS (SELECT mapped_trait, count(*) AS variants FROM linked GROUP BY mapped_trait),
pairs AS (
  SELECT a.mapped_trait AS trait_a, b.mapped_trait AS trait_b, count(*) AS shared
  FROM linked a JOIN linked b ON a.snps = b.snps AND a.mapped_trait < b.mapped_trait GROUP BY ALL
)
SELECT trait_a, trait_b, x.variants AS variants_a, y.variants AS variants_b, shared,
       shared * (SELECT count(DISTINCT snps) FROM linked) / (x.variants::DOUBLE * y.variants) AS lift
FROM pairs JOIN sizes x ON x.mapped_trait = trait_a JOIN sizes y ON y.mapped_trait = trait_b
"""


def shared_variant_traits(rows: DataFrame) -> DataFrame:
    """Pairs of traits with variants in common, and how much commoner that is than by chance.

    Variants that are linked to the same traits are counted together before the pairs are made,
    so a combination of traits is expanded once however many variants have it.
    """
    linked = rows.where("mapped_trait IS NOT NULL").select("snps", "mapped_trait").distinct()
    by_variant = linked.groupBy("snps").agg(F.sort_array(F.collect_list("mapped_trait")).alias("traits"))
    combinations = by_variant.groupBy("traits").agg(F.count("*").alias("variants"))
    each = combinations.select("traits", "variants", F.posexplode("traits").alias("at", "trait_a"))
    later = F.slice("traits", F.col("at") + 2, F.size("traits"))
    pairs = each.select("trait_a", F.explode(later).alias("trait_b"), "variants").groupBy("trait_a", "trait_b").agg(F.sum("variants").alias("shared"))
    sizes = each.groupBy("trait_a").agg(F.sum("variants").alias("variants_a"))
    sizes_b = sizes.select(F.col("trait_a").alias("trait_b"), F.col("variants_a").alias("variants_b"))
    total = combinations.agg(F.sum("variants").alias("n"))
    found = lookup_join(lookup_join(pairs, sizes, ["trait_a"], "inner"), sizes_b, ["trait_b"], "inner").crossJoin(F.broadcast(total))
    lift = F.col("shared") * F.col("n") / (F.col("variants_a").cast("double") * F.col("variants_b"))
    return found.select("trait_a", "trait_b", "variants_a", "variants_b", "shared", lift.alias("lift"))


def shared_variant_traits_job(spark: SparkSession, folder: str) -> DataFrame:
    """List pairs of traits with variants in common, to find traits with a shared genetic cause."""
    return shared_variant_traits(associations(spark, folder))


ANCESTRY_COVERAGE_SQL = r"""
WITH cohorts AS (
  SELECT DISTINCT mapped_trait, study_accession, initial_sample_size FROM associations WHERE initial_sample_size IS NOT NULL
), pieces AS (
  SELECT mapped_trait, study_accession, unnest(regexp_split_to_array(initial_sample_size, ',\s')) AS piece FROM cohorts
), numbered AS (
  SELECT *, replace(regexp_extract(piece, '[0-9]+(?:,[0-9]+)*'), ',', '') AS digits FROM pieces
), counted AS (
  SELECT mapped_trait, study_accession, CAST(digits AS BIGINT) AS n,
         CASE WHEN regexp_matches(piece, '(?s)[0-9].* ancestry')
              THEN trim(regexp_extract(piece, '(?s)[0-9]+(?:,[0-9]+)*(.*?) ancestry', 1)) END AS ancestry
  FROM numbered WHERE length(digits) BETWEEN 1 AND 15
), summed AS (
  SELECT mapped_trait, ancestry, count(DISTINCT study_accession) AS studies, CAST(sum(n) AS BIGINT) AS participants
  FROM counted GROUP BY ALL
)
SELECT *, participants / nullif(sum(participants) OVER (PARTITION BY mapped_trait), 0)::DOUBLE AS share FROM summed
"""


def ancestry_coverage(rows: DataFrame) -> DataFrame:
    """Studies and participants of each ancestry per trait, read from the cohort descriptions.

    A description such as "1,234 East Asian ancestry cases, up to 500 individuals" has a piece
    for each cohort: its first number, and the words between that and "ancestry".
    """
    number = "[0-9]+(?:,[0-9]+)*"
    named = rf"(?s){number}(.*?) ancestry"
    cohorts = rows.where("initial_sample_size IS NOT NULL").select("mapped_trait", "study_accession", "initial_sample_size").distinct()
    pieces = cohorts.select("mapped_trait", "study_accession", F.explode(F.split("initial_sample_size", r",\s")).alias("piece"))
    digits = F.replace(F.regexp_extract("piece", number, 0), F.lit(","), F.lit(""))
    ancestry = F.when(F.col("piece").rlike(named), F.trim(F.regexp_extract("piece", named, 1)))
    counted = pieces.select("mapped_trait", "study_accession", ancestry.alias("ancestry"), digits.alias("digits")).where(
        F.length("digits").between(1, 15)
    )
    summed = counted.groupBy("mapped_trait", "ancestry").agg(
        F.count_distinct("study_accession").alias("studies"), F.sum(F.col("digits").cast("bigint")).alias("participants")
    )
    of_trait = F.sum("participants").over(Window.partitionBy("mapped_trait"))
    return summed.withColumn("share", F.try_divide(F.col("participants").cast("double"), of_trait))


def ancestry_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many participants of each ancestry the studies of a trait recruited."""
    return ancestry_coverage(associations(spark, folder))


MAP_COMPONENTS = 11


def study_genome_map(rows: DataFrame, k: int = MAP_COMPONENTS) -> DataFrame:
    """Every study's number of associations and its place on ``k`` principal components of their regions.

    A study is the vector of shares that its associations have in each region of the genome.  It
    stays a short list of its own regions until a task multiplies it; the regions, of which a
    genome has about a thousand, are the only thing that the driver holds.
    """
    located = rows.where("region IS NOT NULL").dropDuplicates([KEY]).groupBy("study_accession", "region").agg(F.count("*").alias("n"))
    located = cut_lineage(located, "study-regions")
    regions = [r["region"] for r in located.select("region").distinct().orderBy("region").collect()]
    size = len(regions)
    places = rows.sparkSession.createDataFrame(list(enumerate(regions)), "place int, region string")
    of_study = F.sum("n").over(Window.partitionBy("study_accession"))
    shares = lookup_join(located, places, ["region"], "inner").withColumn("associations", of_study)
    share = (F.col("n") / F.col("associations")).alias("share")
    studies = cut_lineage(
        shares.select("study_accession", "associations", "place", share)
        .groupBy("study_accession", "associations")
        .agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("of")),
        "study-vectors",
    )

    def dense(batch: pa.RecordBatch, size: int) -> np.ndarray:
        lists, parts = batch.column(0), batch.column(0).flatten()
        out = np.zeros((len(lists), size))
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        out[row, parts.field("place").to_numpy()] = parts.field("share").to_numpy()
        return out

    cov = wide_covariance(studies.select("of"), size, dense)
    model = principal_components(cov, min(k, size))
    report(f"study map: shares of the total variance {[v / max(np.trace(cov), 1e-300) for v in model.eigenvalues]}")
    weights = np.array(model.components).reshape(size, -1)
    columns = []
    for i in range(k):
        if i >= min(k, size):
            columns.append(F.lit(None).cast("double").alias(f"pc_{i + 1}"))
            continue
        v = F.lit(weights[:, i].tolist())
        dot = F.aggregate("of", F.lit(0.0), lambda total, s: total + s["share"] * F.get(v, s["place"]))
        columns.append(dot.alias(f"pc_{i + 1}"))
    return studies.select("study_accession", "associations", *columns)


def study_genome_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place studies on components of where their associations lie, to find studies with alike signals."""
    return study_genome_map(associations(spark, folder))
