"""Streaming sliding-window aggregates of purchases and returns per client."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.functions.constants import create_literal_df
from holdfast.functions.lines import has_client_and_order_date, is_purchase, is_return
from holdfast.functions.numbers import money_sum, safe_divide
from holdfast.operators.lines import filter_client_activity
from holdfast.schemas import DELIVERED_LINES
from holdfast.sources import folders
from holdfast.sources.results import read_table_or_empty
from holdfast.sources.stored_tables import PartitionedTable
from holdfast.streaming.base import StreamJob

_COLUMNS = """
    client_id bigint, window_start date,
    sales_net decimal(38,4), nr_orders bigint, return_count bigint
"""


class WindowFeatureStream(StreamJob):
    """Merges each batch into epoch-aligned windows of ``window_days``, sliding by ``slide_days``.

    A line loaded more than ``lateness_days`` after its order date goes to a late-data table
    instead. Lateness is based on the line's own load and order dates rather than a watermark,
    which would drop lines silently and make results depend on batch boundaries. The lateness
    limit also closes old windows, so a batch rewrites only the few that are still open.
    """

    schema = DELIVERED_LINES

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        window_days: int = HORIZON_DAYS,
        slide_days: int = 30,
        lateness_days: int = 30,
    ) -> None:
        if not 0 < slide_days <= window_days:
            raise ValueError(
                "windows must slide by at least a day and at most their length"
            )
        super().__init__(spark, inbox, output)
        self.window_days = window_days
        self.slide_days = slide_days
        self.lateness_days = lateness_days
        self.windows = PartitionedTable(
            spark,
            self.locate("windows"),
            _COLUMNS,
            "window_start",
            _aggregate_window_totals,
        )

    def updates(self) -> DataFrame:
        return self.arrivals().filter(has_client_and_order_date())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = (
            F.datediff("load_date", "date_order") > self.lateness_days
        ).eqNullSafe(True)
        late_lines_path = folders.join(self.locate("late_lines"), f"batch={batch_id}")
        # Collect the order days of on-time purchases and returns in the same pass that writes the
        # late lines. These days determine which windows the batch affects.
        activity_day = F.when(
            ~is_late & (is_purchase() | is_return()), F.unix_date("date_order")
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation, F.collect_set(activity_day).alias("days")
        )
        observed_df.filter(is_late).write.parquet(late_lines_path, mode="overwrite")
        days_df = create_literal_df(
            self.spark, [{"day": day} for day in observation.get["days"]], "day int"
        )
        self.windows.merge(
            self._in_windows(batch_df.filter(~is_late)),
            str(batch_id),
            self._with_window_start(days_df),
        )

    def result(self) -> DataFrame:
        """Return a row per client and window with a purchase or return, including open windows."""
        return self.windows.read().select(
            "client_id",
            "window_start",
            F.date_add("window_start", self.window_days).alias("window_end"),
            "sales_net",
            "nr_orders",
            "return_count",
            safe_divide("return_count", "nr_orders").alias("ret_pct"),
        )

    def late_lines(self) -> DataFrame:
        """Return the late-arriving lines that were excluded from the windows."""
        return read_table_or_empty(
            self.spark, self.locate("late_lines"), DELIVERED_LINES
        )

    def _in_windows(self, lines_df: DataFrame) -> DataFrame:
        """Explode purchases and returns by window, using epoch days to avoid time zone effects."""
        activity_df = filter_client_activity(lines_df).withColumn(
            "day", F.unix_date("date_order")
        )
        return self._with_window_start(activity_df).select(
            "client_id",
            "window_start",
            F.when(is_purchase(), F.col("sales_net")).alias("sales_net"),
            is_purchase().cast("bigint").alias("nr_orders"),
            is_return().cast("bigint").alias("return_count"),
        )

    def _with_window_start(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one per window containing its ``day`` (days since 1970-01-01)."""
        day = F.col("day")
        latest_start = day - F.pmod(day, F.lit(self.slide_days))
        starts = F.sequence(
            latest_start, day - self.window_days + 1, F.lit(-self.slide_days)
        )
        return rows.withColumn("start", F.explode(starts)).withColumn(
            "window_start", F.date_from_unix_date("start")
        )


def _aggregate_window_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("client_id", "window_start").agg(
        money_sum("sales_net").alias("sales_net"),
        F.expr("sum(nr_orders) AS nr_orders"),
        F.expr("sum(return_count) AS return_count"),
    )
