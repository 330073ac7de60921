"""Train, persist and apply the churn classifier."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import config
from holdfast.concurrency import MAX_CONCURRENT_JOBS
from holdfast.config import CHANNELS, HORIZON_DAYS, SEED
from holdfast.errors import NotEnoughHistoryError
from holdfast.functions.constants import create_literal_df
from holdfast.operators.features import feature_columns
from holdfast.sources import folders
from holdfast.workspace import materialize

# Spark config key for the training partition count, used when the caller does not specify one.
FIT_PARTITIONS_SETTING = "spark.holdfast.fit.partitions"

# Early stopping tolerance: the minimum relative improvement in validation loss per tree.
_LEAST_IMPROVEMENT = 0.001
# Declaring both classes keeps the model binary even if the training set contains only one.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Spark ML rejects infinite inputs. Trees only compare values, so clipping them is safe.
_LARGEST_INPUT = 1e300
# Training caches a few hundred bytes per client, and anything that spills to disk is reread on
# every pass. This many clients take about a third of a gigabyte.
_CACHED_CLIENTS_PER_CORE = 1_500_000


def boosted_trees(
    trees: int = config.TREES,
    max_depth: int = config.MAX_DEPTH,
    learning_rate: float = config.LEARNING_RATE,
    seed: int = SEED,
    stop_early: bool = True,
) -> GBTClassifier:
    """Build the default estimator, a gradient-boosted trees (GBT) classifier.

    With ``stop_early``, ``trees`` is an upper bound; see :func:`select_num_trees`.
    """
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=config.MIN_LEAF_CLIENTS,
        maxBins=config.MAX_BINS,
        validationTol=_LEAST_IMPROVEMENT,
        seed=seed,
    )
    return estimator.setValidationIndicatorCol("validates") if stop_early else estimator


def random_forest(
    trees: int = 30, max_depth: int = 6, seed: int = SEED
) -> RandomForestClassifier:
    """Build a random forest, an alternative estimator that trains its trees in parallel."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        maxBins=config.MAX_BINS,
        seed=seed,
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and the metadata needed to reproduce its features."""

    pipeline: PipelineModel
    channels: Sequence[str]
    horizon: int
    train_clients: int
    train_churned: int
    fit_partitions: int | None = None

    @property
    def features(self) -> list[str]:
        return feature_columns(self.channels)

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[-1]

    def score(self, rows: DataFrame, leaf_column: str | None = None) -> DataFrame:
        """Add the churn probability ``preds`` and, optionally, the leaf index for each tree."""
        output_cols = [vector_to_array(F.col("probability"))[1].alias("preds")]
        params = {}
        if leaf_column:
            params[self.classifier.leafCol] = leaf_column
            output_cols.append(vector_to_array(F.col(leaf_column)).alias(leaf_column))
        scored_df = self.pipeline.transform(
            _with_model_inputs(rows, self.features), params
        )
        return scored_df.select(
            *[name for name in rows.columns if name != "preds"], *output_cols
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance as its share of the total split gain."""
        scores = self.classifier.featureImportances.toArray().tolist()
        return create_literal_df(
            spark,
            [
                {"feature": name, "importance": score}
                for name, score in zip(self.features, scores)
            ],
            "feature string, importance double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its hyperparameters, overwriting any existing model at ``path``."""
        self.pipeline.write().overwrite().save(folders.join(path, "pipeline"))
        metadata = {field.name: getattr(self, field.name) for field in fields(self)[1:]}
        manifest = json.dumps({**metadata, "features": self.features})
        create_literal_df(spark, [{"value": manifest}], "value string").write.mode(
            "overwrite"
        ).text(folders.join(path, "manifest"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        manifest = json.loads(
            spark.read.text(folders.join(path, "manifest")).first().value
        )
        metadata = {field.name: manifest.get(field.name) for field in fields(cls)[1:]}
        return cls(PipelineModel.load(folders.join(path, "pipeline")), **metadata)


@dataclass(frozen=True)
class TrainingData:
    """A training set that can be reused across fits. Built by :func:`prepare_training_data`."""

    rows: DataFrame
    assembler: VectorAssembler
    channels: Sequence[str]
    partitions: int
    clients: int
    churned: int
    validating: int


def prepare_training_data(
    train_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    fit_partitions: int | None = None,
) -> TrainingData:
    """Repartition a training set, assemble its feature vectors and count its clients."""
    num_partitions = fit_partitions or default_fit_partitions(train_df.sparkSession)
    features = feature_columns(channels)
    assembler = VectorAssembler(
        inputCols=[f"input_{c}" for c in features], outputCol="features"
    )
    df = assembler.transform(
        _with_model_inputs(repartition_for_fitting(train_df, num_partitions), features)
    )
    label = F.col("churn").cast("double").alias("label", metadata=_BINARY_LABEL)
    is_validation = (
        F.expr("pmod(xxhash64(client_id), 1000) / 1000") < config.VALIDATION_FRACTION
    )
    # Truncate the lineage: training plans its input several times and sends that plan with every
    # task of every pass.
    df = materialize(df.select("features", label, is_validation.alias("validates")))
    counts = df.selectExpr(
        "count(*)", "count_if(label = 1)", "count_if(validates)"
    ).first()
    return TrainingData(df, assembler, list(channels), num_partitions, *counts)


def train_classifier(
    dataset: DataFrame | TrainingData,
    estimator: Estimator | None = None,
    channels: Sequence[str] = CHANNELS,
    horizon: int = HORIZON_DAYS,
    fit_partitions: int | None = None,
) -> ChurnModel:
    """Fit any probabilistic Spark ML classifier, by default :func:`boosted_trees`, to ``churn``.

    The estimator receives only the features, unscaled and unweighted, with missing values imputed
    as 0. With early stopping, the number of boosted trees is selected first and the model is then
    refitted on all rows. ``fit_partitions`` is the number of training partitions; see
    :func:`default_fit_partitions`. A :class:`TrainingData` input uses its own partition count and
    channels.
    """
    is_prepared = isinstance(dataset, TrainingData)
    training_data = (
        dataset
        if is_prepared
        else prepare_training_data(dataset, channels, fit_partitions)
    )
    if not training_data.clients:
        raise NotEnoughHistoryError(
            "the train set is empty: nobody bought in its feature window"
        )
    estimator = (estimator or boosted_trees()).copy()
    if isinstance(estimator, GBTClassifier) and estimator.isSet(
        estimator.validationIndicatorCol
    ):
        estimator.setMaxIter(_find_early_stopping_num_trees(estimator, training_data))
        estimator.clear(estimator.validationIndicatorCol)
    pipeline = PipelineModel(
        [training_data.assembler, estimator.fit(training_data.rows)]
    )
    counts = training_data.clients, training_data.churned, training_data.partitions
    return ChurnModel(pipeline, list(training_data.channels), horizon, *counts)


def select_num_trees(train_df: DataFrame, channels: Sequence[str] = CHANNELS) -> int:
    """Select the default estimator's tree count by early stopping on a fixed validation split."""
    return _find_early_stopping_num_trees(
        boosted_trees(), prepare_training_data(train_df, channels)
    )


def max_concurrent_fits(spark: SparkSession, clients: int) -> int:
    """Return how many models can train concurrently in memory, each on ``clients`` rows."""
    cache_capacity = spark.sparkContext.defaultParallelism * _CACHED_CLIENTS_PER_CORE
    return max(1, min(MAX_CONCURRENT_JOBS, cache_capacity // max(clients, 1)))


def default_fit_partitions(spark: SparkSession) -> int:
    """The setting ``spark.holdfast.fit.partitions``, or else the cores of the cluster."""
    return int(
        spark.conf.get(
            FIT_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
    )


def repartition_for_fitting(clients: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort by ``client_id`` to give iterative training a deterministic layout.

    Spark ML samples per partition, so a seed only reproduces a fit if the layout is also the same.
    """
    return clients.repartition(num_partitions, "client_id").sortWithinPartitions(
        "client_id"
    )


def _find_early_stopping_num_trees(
    estimator: GBTClassifier, training_data: TrainingData
) -> int:
    can_validate = 0 < training_data.validating < training_data.clients
    return estimator.copy().fit(training_data.rows).getNumTrees if can_validate else 1


def _with_model_inputs(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    input_exprs = [
        f"greatest(-{_LARGEST_INPUT}, least({_LARGEST_INPUT}, "
        f"nanvl(coalesce(double({name}), 0), 0))) AS input_{name}"
        for name in features
    ]
    return rows.selectExpr("*", *input_exprs)
