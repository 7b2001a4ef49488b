"""Streaming jobs that ingest each sale or broker message exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import finite
from tillframe.operators.joins import union_all
from tillframe.operators.sales.summaries import (
    OUTLIER_THRESHOLD,
    SALE_COLUMNS,
    amount_above,
)
from tillframe.operators.sales.uploads import (
    MESSAGE_FIELDS,
    MESSAGE_KEY,
    OK,
    is_ok,
    parse_messages,
)
from tillframe.session import run_concurrently
from tillframe.streaming.job import StreamJob
from tillframe.workspace import cached


class SalesArchive(StreamJob):
    """Archives sales exactly once across retries and restarts. Non-finite amounts become null."""

    output_mode = "append"

    def __init__(self, sales: DataFrame, output: str):
        cleaned_df = sales.withColumn("amount", finite("amount")).select(
            *SALE_COLUMNS, "arrived_at"
        )
        super().__init__(cleaned_df, output)
        self.sales = self.distinct_table("sales", cleaned_df.schema, ["txn_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.sales.read()


class AmountOutliers(SalesArchive):
    """Stores one alert for each sale whose amount is strictly above a fixed threshold."""

    def __init__(
        self, sales: DataFrame, output: str, threshold: float = OUTLIER_THRESHOLD
    ):
        super().__init__(sales.filter(amount_above(threshold)), output)


class MessageIngest(StreamJob):
    """Parses broker messages into a typed table and a quarantine table, dropping redeliveries."""

    output_mode = "append"

    def __init__(self, messages: DataFrame, output: str):
        metadata_cols = (*MESSAGE_KEY, "arrived_at")
        rejected_payload = F.when(~is_ok(), F.col("payload")).alias("payload")
        parsed_df = parse_messages(messages).select(
            *metadata_cols, "status", *MESSAGE_FIELDS, rejected_payload
        )
        super().__init__(parsed_df, output)
        self.sales = self.distinct_table(
            "sales",
            parsed_df.select(*metadata_cols, *MESSAGE_FIELDS).schema,
            MESSAGE_KEY,
        )
        self.quarantine = self.distinct_table(
            "quarantine",
            parsed_df.select(*metadata_cols, "status", "payload").schema,
            MESSAGE_KEY,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest(batch_df, batch_id)

    def ingest(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of parsed messages and return the newly inserted valid ones."""
        with cached(batch_df):
            inserted = run_concurrently(
                self.spark,
                accepted=lambda: self.sales.add(batch_df.filter(is_ok()), batch_id),
                rejected=lambda: self.quarantine.add(
                    batch_df.filter(~is_ok()), batch_id
                ),
            )
        return inserted["accepted"]

    def result(self) -> DataFrame:
        accepted_df = self.sales.read().withColumn("status", F.lit(OK))
        messages = union_all([accepted_df, self.quarantine.read()])
        return messages.select(*MESSAGE_KEY, "arrived_at", "status", *MESSAGE_FIELDS)

    def report(self) -> dict[str, int]:
        return {
            "accepted": self.sales.read().count(),
            "rejected": self.quarantine.read().count(),
        }
