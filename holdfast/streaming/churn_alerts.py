"""Churn alerts for inactive clients, corrected as late purchases arrive.

The stored table has one row per activity period, from ``first_day`` to ``last_purchase``. No other
state is needed: dates within a period can never trigger an alert, regardless of late-arriving
data. A period gets an ``alert_date`` once the inactivity after it reaches the churn horizon.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.functions.days import day_literal, add_days
from holdfast.operators.cadence import aggregate_purchase_blocks
from holdfast.operators.joins import lookup_join
from holdfast.operators.lines import filter_client_purchases
from holdfast.schemas import CLIENT_LINES
from holdfast.sources.stored_tables import KeyedTable
from holdfast.streaming.base import StreamJob
from holdfast.workspace import materialize

_COLUMNS = """
    client_id bigint, last_purchase date, first_day date,
    alert_date date, won_back_on date, withdrawn boolean
"""


class ChurnAlertStream(StreamJob):
    """Emits an alert when a client goes ``horizon`` days without another purchase.

    The event-time clock is the latest purchase date across all clients, so a batch can also trigger
    alerts for clients it does not contain. The clock is committed with the table. Each batch
    shuffles only its own clients' activity periods and those that become due as the clock advances,
    and writes only changed rows.
    """

    schema = CLIENT_LINES

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, horizon: int = HORIZON_DAYS
    ) -> None:
        super().__init__(spark, inbox, output)
        self.horizon = horizon
        self.spells = KeyedTable(
            spark,
            self.locate("alerts"),
            _COLUMNS,
            key=["client_id", "last_purchase"],
            deleted_when="withdrawn",
        )

    def updates(self) -> DataFrame:
        return filter_client_purchases(self.arrivals())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_periods = aggregate_purchase_blocks(
            batch_df, block_days=self.horizon
        ).selectExpr("client_id", "first_day", "last_day AS last_purchase")
        new_periods = materialize(new_periods)
        batch_max_date = new_periods.agg(F.max("last_purchase")).first()[0]
        if batch_max_date is None:
            return
        prev_as_of = date.fromisoformat(
            self.spells.facts().get("clock", str(batch_max_date))
        )
        as_of = max(prev_as_of, batch_max_date)
        buyers = new_periods.select("client_id")

        existing = self.spells.read(
            lambda df: lookup_join(df, buyers, ["client_id"], "left_semi")
        )
        periods = existing.selectExpr(
            "client_id",
            "first_day",
            "last_purchase",
            "struct(first_day, alert_date, won_back_on) AS stored",
        ).unionByName(new_periods, allowMissingColumns=True)
        changes = _get_changed_activity_periods(periods, as_of, self.horizon)
        if as_of > prev_as_of:
            changes = changes.unionByName(self._fallen_due(prev_as_of, as_of, buyers))
        self.spells.upsert(changes, clock=str(as_of))

    def result(self) -> DataFrame:
        """Return one row per alert, with the client's win-back date, if any."""
        alerts = self.spells.read().filter("alert_date IS NOT NULL")
        return alerts.select("client_id", "last_purchase", "alert_date", "won_back_on")

    def _fallen_due(
        self, prev_as_of: date, as_of: date, buyers: DataFrame
    ) -> DataFrame:
        """Return alerts that became due between the two dates for clients not in ``buyers``."""
        newly_due = _is_alert_due(as_of, self.horizon) & ~_is_alert_due(
            prev_as_of, self.horizon
        )
        due_periods = self.spells.read(lambda df: df.filter(newly_due))
        inactive_df = lookup_join(due_periods, buyers, ["client_id"], "left_anti")
        return inactive_df.withColumn(
            "alert_date", F.date_add("last_purchase", self.horizon)
        )


def _is_alert_due(as_of: date, horizon: int) -> Column:
    return F.col("last_purchase") <= day_literal(add_days(as_of, -horizon))


def _get_changed_activity_periods(
    periods: DataFrame, as_of: date, horizon: int
) -> DataFrame:
    """Merge stored and new activity periods, and return only the changed rows.

    A period is merged into a later-ending one if that one starts within the horizon. A stored
    period whose end date changes is marked ``withdrawn``, which deletes its old row.
    """
    periods_by_end = (
        periods.repartition("client_id")
        .groupBy("client_id", "last_purchase")
        .agg(F.min("first_day").alias("first_day"), F.max("stored").alias("stored"))
    )
    newest_first = Window.partitionBy("client_id").orderBy(F.desc("last_purchase"))
    next_start = F.min("first_day").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_horizon = F.datediff("won_back_on", "last_purchase") <= horizon
    is_due = _is_alert_due(as_of, horizon)
    merged_periods = (
        periods_by_end.withColumn("won_back_on", next_start)
        .withColumn("withdrawn", within_horizon.eqNullSafe(True))
        .withColumn("spell", F.count_if(~F.col("withdrawn")).over(newest_first))
        .withColumn(
            "first_day",
            F.min("first_day").over(Window.partitionBy("client_id", "spell")),
        )
        .withColumn("alert_date", F.when(is_due, F.date_add("last_purchase", horizon)))
    )
    return merged_periods.filter(
        """IF(withdrawn, stored IS NOT NULL,
              stored IS DISTINCT FROM struct(first_day, alert_date, won_back_on))"""
    ).drop("stored", "spell")
