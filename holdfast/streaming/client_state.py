"""Incrementally update each client's lifetime totals and purchase cadence from sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.days import floored_mean_gap
from holdfast.functions.lines import is_purchase, is_return
from holdfast.functions.numbers import money_sum
from holdfast.operators.lines import filter_client_activity
from holdfast.schemas import CLIENT_LINES
from holdfast.sources.stored_tables import KeyedTable
from holdfast.streaming.base import StreamJob

_COLUMNS = """
    client_id bigint, nr_orders bigint, return_count bigint, revenue decimal(38,4),
    first_purchase date, last_purchase date, purchase_days bigint, cadence int
"""


class ClientStateStream(StreamJob):
    """Aggregates sales lines per client in Spark's state store and upserts the changed clients.

    There is no watermark because lifetime totals must include all late-arriving data. Per-client
    state is a few scalars and a set of purchase dates, bounded by the number of calendar days.
    """

    schema = CLIENT_LINES

    def __init__(self, spark: SparkSession, inbox: str, output: str) -> None:
        super().__init__(spark, inbox, output)
        self.clients = KeyedTable(
            spark, self.locate("clients"), _COLUMNS, key=["client_id"]
        )

    def updates(self) -> DataFrame:
        purchase_date = F.when(is_purchase(), F.col("date_order"))
        cadence = floored_mean_gap(
            "first_purchase", "last_purchase", F.col("purchase_days")
        )
        return (
            filter_client_activity(self.arrivals())
            .groupBy("client_id")
            .agg(
                F.count_if(is_purchase()).alias("nr_orders"),
                F.count_if(is_return()).alias("return_count"),
                money_sum(F.when(is_purchase(), F.col("sales_net"))).alias("revenue"),
                F.min(purchase_date).alias("first_purchase"),
                F.max(purchase_date).alias("last_purchase"),
                F.size(F.collect_set(purchase_date))
                .cast("bigint")
                .alias("purchase_days"),
            )
            .withColumn("cadence", cadence)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.clients.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return one row per client with at least one purchase or return."""
        return self.clients.read()
