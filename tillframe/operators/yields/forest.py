"""Random-forest yield models, trained and scored with MLlib."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.functions.numbers import all_finite, finite
from tillframe.kernels import leaf_boxes
from tillframe.operators.yields.training import (
    PREDICTION,
    SEED,
    NullModel,
    require_features,
)
from tillframe.sources import paths
from tillframe.sources.schemas import FEATURES, LABEL
from tillframe.sources.tables import create_small_table
from tillframe.workspace import create_scratch_folder

MAX_ROWS_PER_TRAINING_TASK = 1_000_000
# Per-task memory limit for node histograms, which cannot spill to disk. This is enough to train one
# level of the default forest in a single pass; larger forests need more passes.
HISTOGRAM_MEGABYTES = 96
# Histogram updates are random memory accesses. At or above this row count, it is faster to run more
# passes with histograms that fit in the CPU cache. The resulting trees are identical.
MIN_ROWS_FOR_SMALL_PASSES = 100_000
SMALL_PASS_MEGABYTES = 4


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each tree bootstraps the full training set and considers all features.

    Depth is capped because each additional level adds a pass over the data and doubles the model
    size.
    """

    trees: int = 120
    seed: int = SEED
    max_depth: int = 8
    max_bins: int = 32
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class ForestModel:
    """A fitted random-forest pipeline and its feature names."""

    pipeline: PipelineModel

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns required for prediction."""
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def regressor(self) -> RandomForestRegressionModel:
        """The MLlib model, which predicts the ``deviation`` from the label range's midpoint."""
        return self.pipeline.stages[1]

    def from_deviation(self, df: DataFrame) -> DataFrame:
        """Add ``tch_pred`` by converting each row's ``deviation`` back to a yield."""
        return self.pipeline.stages[-1].transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``tch_pred``, which is null where a feature is null, NaN or infinite."""
        features = self.features
        require_features(df, features)
        # VectorAssembler rejects missing values, so impute zeros and null out those predictions.
        imputed = [
            F.coalesce(finite(feature), F.lit(0.0)).alias(feature)
            for feature in features
        ]
        scored_df = self.pipeline.transform(
            df.select(F.struct("*").alias("_row"), *imputed)
        )
        is_complete = all_finite(F.col("_row")[feature] for feature in features)
        return scored_df.select(
            "_row.*", F.when(is_complete, F.col(PREDICTION)).alias(PREDICTION)
        )

    def with_grid_deviations(
        self, df: DataFrame, grids: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Add a ``deviations`` array with one entry per combination of feature values in ``grids``.

        The last grid varies fastest. This is much faster than scoring each combination separately.
        """
        fixed_features = [feature for feature in self.features if feature not in grids]
        require_features(df, fixed_features)
        leaves = self.leaves(df.sparkSession)
        grids_by_index = {
            self.features.index(feature): grid for feature, grid in grids.items()
        }

        @F.arrow_udf("array<double>")
        def predict_grid_udf(features: pa.Array) -> pa.Array:
            return leaf_boxes.predict_grid(leaves, grids_by_index, features)

        inputs = F.array(
            *(F.col(f) if f in fixed_features else F.lit(0.0) for f in self.features)
        )
        return df.withColumn(
            "deviations", F.when(all_finite(fixed_features), predict_grid_udf(inputs))
        )

    def leaves(self, spark: SparkSession) -> leaf_boxes.LeafBoxes:
        """Collect the leaves of all trees. Their count is bounded by the tree count and depth."""
        return leaf_boxes.build_leaf_boxes(
            self.nodes(spark).toArrow(), len(self.features)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Read the tree nodes from a saved copy of the model, as PySpark does not expose them."""
        model_path = paths.join(create_scratch_folder(spark, "forest"), "model")
        self.regressor.save(model_path)
        return spark.read.parquet(paths.join(model_path, "data")).select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("nodeData.prediction").alias("value"),
            F.col("nodeData.rawCount").alias("row_count"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        """Load a saved model. The training data is not required."""
        return cls(PipelineModel.load(path))


def forest_fit(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    settings: ForestSettings = ForestSettings(),
    key: str = "plot_id",
) -> ForestModel | NullModel:
    """Fit a forest on the valid rows, or return ``NullModel`` if none. ``key`` must be unique."""
    valid_df = train.filter(all_finite([*features, label]))
    row_count, label_min, label_max = valid_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if not row_count:
        return NullModel(tuple(features))

    # Centre the label on its range's midpoint, as a tree with an empty bootstrap sample predicts 0.
    midpoint = (label_min + label_max) / 2
    centred_df = valid_df.select(
        key, *features, (F.col(label) - midpoint).alias("label")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regressor = RandomForestRegressor(
        predictionCol="deviation",
        numTrees=settings.trees,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all",
        maxMemoryInMB=_histogram_megabytes(row_count),
    )
    # MLlib's bootstrap sampling depends on row position. Partition and sort using only the key and
    # row count, so that training is deterministic regardless of the input layout and a partition
    # recomputed after an executor failure gets the same samples.
    partitioned_df = centred_df.repartition(
        _training_tasks(row_count), key
    ).sortWithinPartitions(key)
    forest = regressor.fit(assembler.transform(partitioned_df))

    clamped_expr = (
        f"least(greatest(deviation + {midpoint}D, {label_min}D), {label_max}D)"
    )
    prediction_expr = f"if(deviation IS NULL, NULL, {clamped_expr}) AS {PREDICTION}"
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {prediction_expr} FROM __THIS__"
    )
    return ForestModel(PipelineModel([assembler, forest, postprocessor]))


def _training_tasks(row_count: int) -> int:
    """Return the task count. Square-root scaling balances parallelism and histogram shuffle cost."""
    base_task_count = 2 ** max(1, math.isqrt(row_count // 500).bit_length() - 1)
    return max(base_task_count, math.ceil(row_count / MAX_ROWS_PER_TRAINING_TASK))


def _histogram_megabytes(row_count: int) -> int:
    """Return the per-task memory limit, in MB, for the node histograms built in one pass."""
    return (
        SMALL_PASS_MEGABYTES
        if row_count >= MIN_ROWS_FOR_SMALL_PASSES
        else HISTOGRAM_MEGABYTES
    )


def feature_importance(
    spark: SparkSession, model: ForestModel | NullModel, k: int | None = None
) -> DataFrame:
    """Rank features by their share of the forest's error reduction, in descending order.

    Returns only the top ``k``, if given. If no tree has a split, all features get equal importance.
    """
    schema = "rank_no int, feature string, importance double"
    if not model:
        return create_small_table(spark, [], schema)
    gains = model.regressor.featureImportances.toArray()
    weights = gains if gains.any() else np.ones_like(gains)
    importances = (weights / weights.sum()).tolist()
    ranking = sorted(zip(model.features, importances), key=lambda item: -item[1])[:k]
    rows = [
        (rank, feature, importance)
        for rank, (feature, importance) in enumerate(ranking, 1)
    ]
    return create_small_table(spark, rows, schema)
