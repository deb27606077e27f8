"""The fitted feature steps as one Spark ML stage: category codes, scaling and principal components.

The dictionaries may hold as many values as the table has rows, so they are saved as a table beside
the stage's parameters and never read whole by the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from assocflow.operators.dictionary import encode, fit_dictionaries
from assocflow.operators.features import MinMaxModel, PCAModel, assemble, fit_minmax, fit_pca, load_json, save_json
from assocflow.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from assocflow.workdir import cut_lineage


class _Fields(Params):
    numericCols = Param(Params._dummy(), "numericCols", "fields used as they are", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "fields replaced by their frequency rank", TypeConverters.toListString)

    def _vectors(self, rows: DataFrame, dictionary: DataFrame) -> DataFrame:
        categories = self.getOrDefault("categoricalCols")
        coded = encode(rows, dictionary, categories, reserve_unseen=True)
        return assemble(coded, self.getOrDefault("numericCols"), [f"{c}_index" for c in categories])


class FeatureChain(Estimator, _Fields, DefaultParamsReadable, DefaultParamsWritable):
    """Learns dictionaries, the range of every feature and all principal components.

    Values that are missing or were not seen in training share one code of their own.  Rows whose
    numeric fields are not all present are left out, in training and afterwards.
    """

    @keyword_only
    def __init__(self, *, numericCols=NUMERIC_FIELDS, categoricalCols=CATEGORICAL_FIELDS):
        super().__init__()
        self._setDefault(numericCols=NUMERIC_FIELDS, categoricalCols=CATEGORICAL_FIELDS)
        self._set(**self._input_kwargs)

    def _fit(self, rows: DataFrame) -> "FeatureChainModel":
        numbers, categories = self.getOrDefault("numericCols"), self.getOrDefault("categoricalCols")
        size = len(numbers) + len(categories)
        dictionary = fit_dictionaries(rows, categories)
        vectors = cut_lineage(self._vectors(rows, dictionary).select("features"), "vectors")
        minmax = fit_minmax(vectors, "features", size)
        pca = fit_pca(minmax.transform(vectors, "features", "scaled"), "scaled", size, size)
        return FeatureChainModel(dictionary, minmax, pca)._set(numericCols=numbers, categoricalCols=categories)


class FeatureChainModel(Model, _Fields, MLReadable, MLWritable):
    """Adds the codes, ``features``, ``scaled`` and the components ``pc_1``, ``pc_2`` and so on."""

    def __init__(self, dictionary: DataFrame, minmax: MinMaxModel, pca: PCAModel):
        super().__init__()
        self.dictionary, self.minmax, self.pca = dictionary, minmax, pca

    def _transform(self, rows: DataFrame) -> DataFrame:
        scaled = self.minmax.transform(self._vectors(rows, self.dictionary), "features", "scaled")
        return scaled.select("*", *self.pca.projection("scaled"))

    def write(self) -> MLWriter:
        return _ChainWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ChainReader()


class _ChainWriter(MLWriter):
    def __init__(self, model: FeatureChainModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.dictionary.write.parquet(f"{path}/dictionary")
        save_json(self.sparkSession, f"{path}/fitted", {"minmax": self.model.minmax.to_json(), "pca": self.model.pca.to_json()})


class _ChainReader(MLReader):
    def load(self, path: str) -> FeatureChainModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        fitted = load_json(self.sparkSession, f"{path}/fitted")
        dictionary = self.sparkSession.read.parquet(f"{path}/dictionary")
        model = FeatureChainModel(dictionary, MinMaxModel(**fitted["minmax"]), PCAModel(**fitted["pca"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
