"""The preparation flow: raw export -> cleaned rows -> codes -> vectors -> scaled -> components."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.operators.clean import clean_associations
from assocflow.operators.dictionary import fit_dictionaries
from assocflow.operators.features import MinMaxModel, PCAModel, assemble_associations, fit_minmax, fit_pca
from assocflow.schema import CATEGORICAL_FIELDS, LABEL, REGRESSION_TARGET, ROW_ID
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage


def associations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "associations")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows, as a lazy plan (select, completeness filter, de-duplication)."""
    return clean_associations(associations(spark, folder))


@dataclass
class Prepared:
    """The intermediates of the preparation flow: stored tables and the models fitted on them."""

    cleaned: DataFrame
    dictionary: DataFrame
    assembled: DataFrame
    minmax: MinMaxModel
    scaled: DataFrame
    pca: PCAModel | None = None

    def components(self) -> DataFrame:
        """row_id, pc_1..pc_k and the trait text carried beside them."""
        assert self.pca is not None
        return self.scaled.select(ROW_ID, *self.pca.projection("scaled"), LABEL)


def prepare(spark: SparkSession, folder: str, with_pca: bool = False) -> Prepared:
    """Clean, fit dictionaries on all cleaned rows, assemble, scale (and optionally fit PCA)."""
    rows = cut_lineage(cleaned(spark, folder), "cleaned")
    dictionary = fit_dictionaries(rows, CATEGORICAL_FIELDS)
    # Fits and models need the vector, the trait and the effect; the long texts stay behind.
    vectors = assemble_associations(rows, dictionary).select(ROW_ID, "features", LABEL, REGRESSION_TARGET)
    assembled = cut_lineage(vectors, "vectors")
    minmax = fit_minmax(assembled, "features", 11)
    scaled = minmax.transform(assembled, "features", "scaled")
    pca = fit_pca(scaled, "scaled", 11, 11) if with_pca else None
    return Prepared(rows, dictionary, assembled, minmax, scaled, pca)


def features_and_label(prepared: Prepared, positions: list[int] = list(range(10))) -> DataFrame:
    """row_id, the scaled features at ``positions`` and the trait as stored, on one row."""
    return prepared.scaled.select(
        ROW_ID,
        F.array(*[F.col("scaled").getItem(i) for i in positions]).alias("features"),
        F.col(LABEL).alias("label"),
    )
