"""Persistent daily rollup per client, updated incrementally from delivered batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.days import day_literal
from holdfast.functions.lines import is_purchase, is_return, units
from holdfast.functions.numbers import money_sum
from holdfast.operators.lines import filter_client_activity
from holdfast.sources.stored_tables import PartitionedTable

_ROLLUP_SCHEMA = """
    client_id bigint, date_order date, sales_net decimal(38,4), quantity double,
    nr_orders bigint, return_count bigint, last_load_date date, order_period date
"""
PERIODS = ("day", "week", "month")


class DailyRollupTable:
    """Purchases and returns per client and order date, partitioned by order ``period``.

    Late-arriving lines are aggregated under their order date, however old. A merge reads and
    rewrites only the affected partitions. An existing table keeps its original ``period``.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day") -> None:
        if period not in PERIODS:
            raise ValueError(f"the period must be one of {PERIODS}, not {period!r}")
        self.table = PartitionedTable(
            spark, path, _ROLLUP_SCHEMA, "order_period", _aggregate_rollup
        )
        self.period = self.table.facts().get("period", period)

    def read(self) -> DataFrame:
        """Return the rollup of all merged lines."""
        return self.table.read().drop("order_period")

    def merge(self, delivered_lines: DataFrame, batch: str, **metadata: str) -> bool:
        """Merge a named batch of lines unless already merged; return whether it was new.

        Lines have no unique key and identical ones all count, so replays are detected only by name.
        """
        period_start = F.col("date_order")
        if self.period != "day":
            period_start = F.trunc(period_start, self.period)
        rows = filter_client_activity(delivered_lines).select(
            "client_id",
            "date_order",
            F.when(is_purchase(), F.col("sales_net")).alias("sales_net"),
            F.when(is_purchase(), units()).otherwise(0.0).alias("quantity"),
            is_purchase().cast("bigint").alias("nr_orders"),
            is_return().cast("bigint").alias("return_count"),
            F.col("load_date").alias("last_load_date"),
            period_start.alias("order_period"),
        )
        return self.table.merge(rows, batch, period=self.period, **metadata)

    def load_by_month(self, delivered_lines: DataFrame, monthly_from: date) -> None:
        """Merge lines loaded before ``monthly_from`` as one batch, then each later month in order.

        Each batch is named after its latest load date, which is saved as a high-water mark. Runs
        resume after that date, so it is safe to rerun after an interruption or as new data arrives.
        """
        load_date = F.col("load_date")
        pending_df = delivered_lines
        if high_water_mark := self.table.facts().get("through"):
            pending_df = pending_df.filter(
                load_date > day_literal(date.fromisoformat(high_water_mark))
            )
        load_month = F.when(load_date >= monthly_from, F.trunc(load_date, "month"))
        batches = (
            pending_df.groupBy(load_month)
            .agg(F.max(load_date).alias("last_day"))
            .collect()
        )
        for last_day in sorted(batch.last_day for batch in batches):
            batch = pending_df.filter(load_date <= day_literal(last_day))
            self.merge(batch, f"through-{last_day}", through=str(last_day))
            pending_df = delivered_lines.filter(load_date > day_literal(last_day))


def _aggregate_rollup(rows: DataFrame) -> DataFrame:
    return rows.groupBy("client_id", "date_order", "order_period").agg(
        money_sum("sales_net").alias("sales_net"),
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(nr_orders) AS nr_orders"),
        F.expr("sum(return_count) AS return_count"),
        F.expr("max(last_load_date) AS last_load_date"),
    )
