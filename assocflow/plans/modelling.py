"""Regression, classification and clustering jobs over the prepared association features.

Rows come from the preparation flow (cleaned, encoded, assembled, min-max scaled) and are split
by the row-id hash, so every job sees the same training and test rows.  Fitted models are small
(coefficients, trees, centres) and live on the driver; scoring is a projection or an Arrow
batch function on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.operators.conv1d import Conv1DModel, fit_conv1d
from assocflow.operators.dictionary import encode, rank_codes
from assocflow.operators.exact_trees import ExactTrees, fit_trees
from assocflow.operators.features import MinMaxModel, assemble, load_json, save_json
from assocflow.operators.joins import lookup_join
from assocflow.operators.split import split_column, three_way_column
from assocflow.operators.svc import fit_one_vs_rest_svc
from assocflow.operators.svr import LinearSVRModel, fit_linear_svr
from assocflow.plans.preparation import Prepared, associations, features_and_label, prepare
from assocflow.reporting import report
from assocflow.schema import (
    CATEGORICAL_FIELDS,
    CLASSIFICATION_POSITIONS,
    FEATURE_ORDER,
    KEY,
    REGRESSION_POSITIONS,
    REGRESSION_TARGET,
    ROW_ID,
)
from assocflow.workdir import cut_lineage

FOREST_TREES = 100


def regression_rows(spark: SparkSession, folder: str, prepared: Prepared | None = None) -> DataFrame:
    """row_id, x (nine scaled values), y (the effect size) and split, materialised once."""
    scaled = (prepared or prepare(spark, folder)).scaled
    rows = scaled.select(
        ROW_ID,
        F.array(*[F.col("scaled").getItem(i) for i in REGRESSION_POSITIONS]).alias("x"),
        F.col(REGRESSION_TARGET).cast("double").alias("y"),
        split_column().alias("split"),
        three_way_column().alias("role"),
    )
    return cut_lineage(rows)


def _vec(df: DataFrame, col: str = "x") -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col(col)))


def _scored(df: DataFrame, predicted) -> DataFrame:
    return df.select(ROW_ID, F.col("y").alias("actual"), predicted.cast("double").alias("predicted"))


@dataclass
class LinearFit:
    intercept: float
    weights: list[float]

    def predict(self, x: str = "x"):
        expr = F.lit(self.intercept)
        for j, w in enumerate(self.weights):
            expr = expr + F.col(x).getItem(j) * F.lit(w)
        return expr


def fit_linear(train: DataFrame) -> LinearFit:
    """Ordinary least squares with intercept via the normal equations (one distributed pass)."""
    model = LinearRegression(featuresCol="vec", labelCol="y", regParam=0.0, solver="normal", standardization=False).fit(
        _vec(train)
    )
    return LinearFit(float(model.intercept), [float(v) for v in model.coefficients])


def _terms(spark: SparkSession, intercept: float, weights: list[float], extra: list[tuple[str, float]] = []) -> DataFrame:
    rows = [("intercept", intercept)] + [(f"w_{j + 1}", w) for j, w in enumerate(weights)] + extra
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and weights of the unpenalised least-squares fit of the effect size."""
    rows = regression_rows(spark, folder)
    fit = fit_linear(rows.filter(F.col("split") == "train"))
    return _terms(spark, fit.intercept, fit.weights)


def batch_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored with the least-squares model fitted on the training rows."""
    rows = regression_rows(spark, folder)
    fit = fit_linear(rows.filter(F.col("split") == "train"))
    return _scored(rows.filter(F.col("split") == "test"), fit.predict())


@dataclass
class EffectModel:
    """Least squares with the dictionaries and bounds behind it: predicts effects from raw fields."""

    dictionary: DataFrame
    minmax: MinMaxModel
    fit: LinearFit

    def predict(self, rows: DataFrame) -> DataFrame:
        """association_id, actual and predicted effect of every row.

        Texts that the dictionaries don't hold get their reserved code.  A row without one of the
        other numbers can't be scored and gets NULL.
        """
        coded = encode(rows.select(KEY, *FEATURE_ORDER), self.dictionary, CATEGORICAL_FIELDS, reserve_unseen=True)
        scaled = self.minmax.transform(assemble(coded, drop_invalid=False))
        x = F.array(*[F.col("scaled").getItem(i) for i in REGRESSION_POSITIONS])
        scored = scaled.select(KEY, F.col(REGRESSION_TARGET).alias("actual"), x.alias("x")).withColumn("predicted", self.fit.predict())
        return scored.select(KEY, "actual", F.when(~F.isnan("predicted"), F.col("predicted")).alias("predicted"))

    def save(self, path: str) -> None:
        self.dictionary.write.mode("errorifexists").parquet(f"{path}/dictionary")
        numbers = {"minmax": self.minmax.to_json(), "fit": {"intercept": self.fit.intercept, "weights": self.fit.weights}}
        save_json(self.dictionary.sparkSession, f"{path}/numbers", numbers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectModel:
        numbers = load_json(spark, f"{path}/numbers")
        return cls(spark.read.parquet(f"{path}/dictionary"), MinMaxModel(**numbers["minmax"]), LinearFit(**numbers["fit"]))


def fit_effect_model(spark: SparkSession, folder: str) -> EffectModel:
    """The least-squares model of the training rows, ready to score associations as they are delivered."""
    prepared = prepare(spark, folder)
    rows = regression_rows(spark, folder, prepared)
    return EffectModel(prepared.dictionary, prepared.minmax, fit_linear(rows.filter(F.col("split") == "train")))


def predict_missing_effects(rows: DataFrame, model: EffectModel) -> DataFrame:
    """association_id and predicted effect of every association reported without one."""
    effect = F.col(REGRESSION_TARGET)
    without = rows.where(effect.isNull() | F.isnan(effect)).dropDuplicates([KEY])
    return model.predict(without).select(KEY, "predicted")


def missing_effect_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effects predicted by least squares for the associations that were reported without one."""
    return predict_missing_effects(associations(spark, folder), fit_effect_model(spark, folder))


def fit_and_score_trees(rows: DataFrame, trees: int, max_depth: int | None = None) -> DataFrame:
    """Squared-error trees fitted on training rows; row_id, actual and the mean prediction of the test rows."""
    model = fit_trees(rows.filter(F.col("split") == "train"), "x", "y", ROW_ID, trees, max_depth=max_depth, seed=42)
    scored = model.predict(rows.filter(F.col("split") == "test"), "x", ROW_ID, "y")
    return _scored(scored, F.col("prediction"))


def tree_regression_job(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """Squared-error regression tree fitted on training rows, scoring the test rows."""
    return fit_and_score_trees(regression_rows(spark, folder), 1, max_depth)


def forest_regression_job(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """100 bootstrapped squared-error trees, each split free to use every feature, seed 42."""
    return fit_and_score_trees(regression_rows(spark, folder), FOREST_TREES, max_depth)


def fit_svr(rows: DataFrame) -> LinearSVRModel:
    return fit_linear_svr(rows.filter(F.col("split") == "train"), len(REGRESSION_POSITIONS), 1.0, 0.1)


def linear_svr_job(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVR (C = 1, epsilon = 0.1): intercept, weights and the objective reached."""
    model = fit_svr(regression_rows(spark, folder))
    return _terms(spark, model.intercept, model.weights, [("objective", model.objective)])


def svr_training_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SVR objective after each pass over the training rows, and the best so far."""
    model = fit_svr(regression_rows(spark, folder))
    rows = [(i + 1, float(j)) for i, j in enumerate(model.history)]
    curve = spark.createDataFrame(rows, "step int, objective double")
    best = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.withColumn("best_objective", F.min("objective").over(best))


def fit_network(rows: DataFrame) -> Conv1DModel:
    train = rows.filter(F.col("split") == "train")
    return fit_conv1d(train, len(REGRESSION_POSITIONS), epochs=10, batch=32, seed=42, role="role")


def conv1d_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """The convolutional network trained on fit rows, scoring the test rows."""
    rows = regression_rows(spark, folder)
    model = fit_network(rows)
    report(f"network losses per epoch (epoch, train, validation): {model.losses}")
    return _scored(rows.filter(F.col("split") == "test"), model.predict("x"))


def conv1d_epoch_losses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation loss of the network after each epoch."""
    model = fit_network(regression_rows(spark, folder))
    return spark.createDataFrame(model.losses, "epoch int, train_loss double, validation_loss double")


# --- classification ----------------------------------------------------------------------


def classification_rows(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, ten scaled features, label and split; NULL labels left out."""
    fl = features_and_label(prepare(spark, folder), CLASSIFICATION_POSITIONS)
    return cut_lineage(fl.filter(F.col("label").isNotNull()).withColumn("split", split_column()))


@dataclass
class LabelIndex:
    table: DataFrame  # label, y
    classes: int

    def encode(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.table, ["label"], "inner")

    def decode(self, df: DataFrame, index_col: str, output: str) -> DataFrame:
        names = self.table.select(F.col("y").alias(index_col), F.col("label").alias(output))
        return lookup_join(df, names, [index_col], "left")


def index_labels(train: DataFrame) -> LabelIndex:
    """Training labels numbered by falling frequency (distributed, any number of labels)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("label").alias("field"), F.col("label").alias("value"), "count"
    )
    table = rank_codes(counts).select(F.col("value").alias("label"), F.col("code").cast("int").alias("y"))
    table = cut_lineage(table)
    return LabelIndex(table, int(table.count()))


def fit_svc_and_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """One-vs-rest hinge classifiers (C = 1) fitted on ``train``; test rows with actual and predicted."""
    labels = index_labels(train)
    model = fit_one_vs_rest_svc(labels.encode(train).withColumnRenamed("features", "x"), labels.classes, 10)
    scored = test.select(ROW_ID, F.col("label").alias("actual"), model.predict_index("features").alias("_p"))
    return labels.decode(scored, "_p", "predicted").select(ROW_ID, "actual", "predicted")


def linear_svc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVC, one trait against the rest, fitted on training rows; test rows labelled."""
    rows = classification_rows(spark, folder)
    return fit_svc_and_predict(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test"))


@dataclass
class TreeFit:
    model: ExactTrees
    labels: LabelIndex

    def predict(self, df: DataFrame) -> DataFrame:
        """row_id, label and predicted label of every row."""
        scored = self.model.predict(df, "features", ROW_ID, "label").withColumn("_p", F.col("prediction").cast("int"))
        return self.labels.decode(scored, "_p", "predicted").select(ROW_ID, "label", "predicted")


def fit_tree_classifier(train: DataFrame, max_depth: int | None = None) -> TreeFit:
    """A Gini tree on the features of ``train``, as deep as its rows can be told apart."""
    labels = index_labels(train)
    return TreeFit(fit_trees(labels.encode(train), "features", "y", ROW_ID, classes=labels.classes, max_depth=max_depth), labels)


def tree_classification_job(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """Gini decision tree fitted on training rows; test rows labelled."""
    rows = classification_rows(spark, folder)
    fit = fit_tree_classifier(rows.filter(F.col("split") == "train"), max_depth)
    return fit.predict(rows.filter(F.col("split") == "test")).select(ROW_ID, F.col("label").alias("actual"), "predicted")


def leaf_profile(fit: TreeFit, train: DataFrame) -> DataFrame:
    """Per leaf and training label: rows, the leaf's rows and its Gini impurity."""
    counts = fit.model.leaves(train, "features", "label").groupBy("leaf", "label").agg(F.count(F.lit(1)).alias("rows"))
    per_leaf = Window.partitionBy("leaf")
    share = F.col("rows") / F.col("leaf_rows")
    return (
        counts.withColumn("leaf_rows", F.sum("rows").over(per_leaf))
        .withColumn("gini", F.lit(1.0) - F.sum(share * share).over(per_leaf))
        .select("leaf", "label", "rows", "leaf_rows", "gini")
    )


def tree_leaf_profile_job(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """Training rows, trait mix and Gini impurity of every leaf of the fitted trait tree."""
    rows = classification_rows(spark, folder)
    train = rows.filter(F.col("split") == "train")
    return leaf_profile(fit_tree_classifier(train, max_depth), train)


# --- clustering --------------------------------------------------------------------------


def fit_kmeans(df: DataFrame, k: int = 3, seed: int = 42, rounds: int = 100):
    """Lloyd's rounds until no centre moves more than 1e-4; from some starts that takes over 20."""
    # Every round reads what is kept here, so that is the vectors alone.
    data = df.select(array_to_vector("features").alias("vec")).persist()
    try:
        return KMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed, maxIter=rounds, tol=1e-4).fit(data)
    finally:
        data.unpersist()


def assign_clusters(model, df: DataFrame) -> DataFrame:
    return model.transform(df.withColumn("vec", array_to_vector("features"))).withColumn("cluster", F.col("cluster").cast("int"))


def kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three Euclidean k-means clusters of the ten scaled features: centre and size of each."""
    rows = cut_lineage(features_and_label(prepare(spark, folder), CLASSIFICATION_POSITIONS))
    model = fit_kmeans(rows)
    sizes = assign_clusters(model, rows).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, center array<double>"
    )
    return centres.join(sizes, "cluster", "left").select("cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def cluster_assignments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's nearest k-means centre beside its trait."""
    rows = cut_lineage(features_and_label(prepare(spark, folder), CLASSIFICATION_POSITIONS))
    model = fit_kmeans(rows)
    return assign_clusters(model, rows).select(ROW_ID, "cluster", F.col("label").alias("disease_trait"))

