"""Column names and roles of the association export and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields the modelling jobs use, in their fixed order.
SELECTED_FIELDS = [
    "initial_sample_size",
    "snps",
    "p_value",
    "pvalue_mlog",
    "or_or_beta",
    "ci_95_text",
    "risk_allele_frequency",
    "context",
    "intergenic",
    "snp_id_current",
    "disease_trait",
]

# Fields that must be non-NULL for a row to survive the default cleaning.
REQUIRED_FIELDS = [
    "initial_sample_size",
    "or_or_beta",
    "ci_95_text",
    "context",
    "intergenic",
    "snp_id_current",
]

# Text fields turned into frequency-rank codes, in selected order.
CATEGORICAL_FIELDS = [
    "initial_sample_size",
    "snps",
    "ci_95_text",
    "risk_allele_frequency",
    "context",
    "snp_id_current",
    "disease_trait",
]

# Numeric fields, in selected order.
NUMERIC_FIELDS = ["p_value", "pvalue_mlog", "or_or_beta", "intergenic"]

# Order of the eleven values in an assembled feature vector: numbers first, then codes.
FEATURE_ORDER = NUMERIC_FIELDS + CATEGORICAL_FIELDS

LABEL = "disease_trait"
KEY = "association_id"
ROW_ID = "row_id"

# Effect regression: x is every scaled position except or_or_beta (index 2) and the trait code (index 10).
REGRESSION_POSITIONS = [0, 1, 3, 4, 5, 6, 7, 8, 9]
REGRESSION_TARGET = "or_or_beta"

# Trait classification and clustering use the first ten scaled positions (all but the trait code).
CLASSIFICATION_POSITIONS = list(range(10))

ASSOCIATIONS_SCHEMA = T.StructType(
    [
        T.StructField("association_id", T.LongType()),
        T.StructField("date_added_to_catalog", T.DateType()),
        T.StructField("pubmedid", T.LongType()),
        T.StructField("first_author", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("journal", T.StringType()),
        T.StructField("study", T.StringType()),
        T.StructField("disease_trait", T.StringType()),
        T.StructField("initial_sample_size", T.StringType()),
        T.StructField("replication_sample_size", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("chr_id", T.StringType()),
        T.StructField("chr_pos", T.StringType()),
        T.StructField("reported_genes", T.StringType()),
        T.StructField("mapped_gene", T.StringType()),
        T.StructField("upstream_gene_distance", T.LongType()),
        T.StructField("downstream_gene_distance", T.LongType()),
        T.StructField("strongest_snp_risk_allele", T.StringType()),
        T.StructField("snps", T.StringType()),
        T.StructField("merged", T.IntegerType()),
        T.StructField("snp_id_current", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("intergenic", T.IntegerType()),
        T.StructField("risk_allele_frequency", T.StringType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("pvalue_mlog", T.DoubleType()),
        T.StructField("p_value_text", T.StringType()),
        T.StructField("or_or_beta", T.DoubleType()),
        T.StructField("ci_95_text", T.StringType()),
        T.StructField("platform_snps_passing_qc", T.StringType()),
        T.StructField("cnv", T.StringType()),
        T.StructField("mapped_trait", T.StringType()),
        T.StructField("mapped_trait_uri", T.StringType()),
        T.StructField("study_accession", T.StringType()),
        T.StructField("genotyping_technology", T.StringType()),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType())]
    + [ASSOCIATIONS_SCHEMA[name] for name in SELECTED_FIELDS]
)

COMPONENTS_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType())]
    + [T.StructField(f"pc_{i}", T.DoubleType()) for i in range(1, 12)]
    + [T.StructField(LABEL, T.StringType())]
)

# Headers of the export as it is downloaded (in lower case), by the column that they name here.
EXPORT_HEADERS = {
    "initial_sample_size": "initial sample size",
    "snps": "snps",
    "p_value": "p-value",
    "pvalue_mlog": "pvalue_mlog",
    "or_or_beta": "or or beta",
    "ci_95_text": "95% ci (text)",
    "risk_allele_frequency": "risk allele frequency",
    "context": "context",
    "intergenic": "intergenic",
    "snp_id_current": "snp_id_current",
    "disease_trait": "disease/trait",
}
