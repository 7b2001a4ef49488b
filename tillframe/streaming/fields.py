"""Streaming jobs over planting plans and uploaded drone images."""

from pyspark.sql import DataFrame

from tillframe.functions.spectral import STANDARD_INDEX, VegetationIndex
from tillframe.operators.imagery import orthophotos
from tillframe.operators.yields.linear import (
    LINEAR_FEATURES,
    linear_fit,
    load_linear,
    save_linear,
)
from tillframe.operators.yields.scenarios import plan_scores
from tillframe.operators.yields.training import train_test_split, training_rows
from tillframe.sources import paths
from tillframe.streaming.job import AggregateTable, StreamJob, select_stream_rows
from tillframe.workspace import cached


class PlanScores(AggregateTable):
    """Maintains the predicted yield for each plot's highest plan revision as plans arrive.

    The linear model is fitted on ``plots`` and saved before the first run. Later runs load it, so
    all predictions in the table come from the same model.
    """

    def __init__(self, plans: DataFrame, output: str, plots: DataFrame):
        spark = plans.sparkSession
        model_path = paths.join(output, "model")
        if "model" not in paths.list_committed_subfolders(spark, output):
            train_df = training_rows(train_test_split(plots, LINEAR_FEATURES))
            save_linear(spark, linear_fit(train_df, LINEAR_FEATURES), model_path)
        scores = plan_scores(plans, load_linear(spark, model_path)).drop("scored")
        super().__init__(scores, output, ["plot_id"])


class OrthophotoCover(StreamJob):
    """Analyses uploads and maintains the vegetation cover of the latest readable image per path.

    Per-path state is kept in a streaming aggregation, so a micro-batch updates only its own paths.
    """

    def __init__(
        self, files: DataFrame, output: str, index: VegetationIndex = STANDARD_INDEX
    ):
        cover = orthophotos.cover_by_path(orthophotos.build_image_catalog(files, index))
        super().__init__(cover, output)
        self.cover = self.keyed_table(
            "cover", cover.drop("unreadable").schema, ["file_path"]
        )
        self.unreadable = self.append_table(
            "unreadable", select_stream_rows(cover, "unreadable").schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.unreadable.append(select_stream_rows(batch_df, "unreadable"), batch_id)
            self.cover.upsert(batch_df.filter(batch_df.unreadable.isNull()), batch_id)

    def result(self) -> DataFrame:
        return self.cover.read()

    def report(self) -> dict[str, int]:
        return {
            "paths": self.result().count(),
            "unreadable": self.unreadable.read().count(),
        }
