"""Estimate each active client's potential revenue, which is the revenue lost if it churns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS, YEAR_DAYS
from holdfast.functions.days import (
    Day,
    day_block,
    day_literal,
    count_distinct_days_in_block,
    add_days,
)
from holdfast.functions.lines import (
    has_client_and_order_date,
    is_purchase,
    is_ordered_between,
)
from holdfast.functions.numbers import MONEY_TYPE, money_sum, null_to_zero, safe_divide
from holdfast.operators.cadence import impute_cadence, with_cadence
from holdfast.operators.folds import NO_PURCHASE_DATE, Fold, Snapshot
from holdfast.operators.lines import filter_before_cutoff, filter_time_window
from holdfast.operators.ordering import in_order, global_summary_window


@dataclass(frozen=True)
class ValuationDates:
    """Reference dates for a client valuation.

    Clients in ``snapshot``, which belongs to ``fold``, are valued from their transactions before
    ``history_end``. ``anchor`` is the latest order date among those transactions, and is the end
    date for both tenure and the trailing year.
    """

    fold: Fold
    snapshot: Snapshot
    history_end: Day
    anchor: Day

    @classmethod
    def for_today(cls, fold: Fold) -> "ValuationDates":
        """Return the valuation dates for clients active on the day after the fold ends."""
        return cls(fold, fold.current, fold.current.cutoff, fold.last_purchase)


def get_valuation_dates(
    lines: DataFrame, horizon: int = HORIZON_DAYS, stop_at_cutoff: bool = False
) -> ValuationDates:
    """Determine the valuation dates for clients in the latest test snapshot.

    History ends ``horizon`` days before the latest transaction of any type. A return after the
    latest purchase therefore leaks the first days of the label period into the history; set
    ``stop_at_cutoff`` to exclude them.
    """
    order_date = F.col("date_order")
    last_purchase_date, last_transaction_date = lines.agg(
        F.max(F.when(is_purchase() & has_client_and_order_date(), order_date)),
        F.max(order_date),
    ).first()
    fold = Fold(last_purchase_date or NO_PURCHASE_DATE, horizon)
    snapshot = fold.test
    history_end = snapshot.cutoff
    if last_purchase_date and not stop_at_cutoff:
        history_end = add_days(last_transaction_date, -horizon)

    # Every snapshot client has a transaction in the window, so earlier dates cannot be the anchor.
    recent_activity = (
        filter_time_window(
            lines.filter(has_client_and_order_date()),
            snapshot.window_start,
            history_end,
        )
        .groupBy("client_id")
        .agg(
            F.max(order_date).alias("last_line"),
            F.bool_or(
                is_purchase() & (order_date < day_literal(snapshot.cutoff))
            ).alias("active"),
        )
    )
    anchor = recent_activity.filter("active").agg(F.max("last_line")).first()[0]
    return ValuationDates(fold, snapshot, history_end, anchor or NO_PURCHASE_DATE)


def client_tenure(
    first_order_date: Column, anchor: Day, year_days: int = YEAR_DAYS
) -> Column:
    """Return the days from the first transaction to ``anchor``, clamped to ``[1, year_days]``."""
    tenure_days = F.datediff(day_literal(anchor), first_order_date)
    return F.greatest(F.lit(1), F.least(F.lit(year_days), tenure_days))


def trailing_year_sales(anchor: Day, year_days: int = YEAR_DAYS) -> Column:
    """Sum sales net of returns over the anchor date and the preceding year."""
    in_trailing_year = is_ordered_between(
        add_days(anchor, -year_days), add_days(anchor, 1)
    )
    return F.sum(F.when(in_trailing_year, null_to_zero("sales_net")))


def potential_revenue(year_days: int = YEAR_DAYS) -> Column:
    """Multiply net sales per day of tenure by the annual purchase count implied by the cadence."""
    daily_sales = F.expr("double(sales_last_year) / nr_days_client")
    return daily_sales * (year_days / (F.col("avg_time_purchase") + 1))


def estimate_potential_revenue(
    lines: DataFrame, dates: ValuationDates, year_days: int = YEAR_DAYS
) -> DataFrame:
    """Compute tenure, trailing-year sales, cadence and potential revenue per snapshot client."""
    order_date = F.col("date_order")
    purchase_date = F.when(
        is_purchase() & (order_date < day_literal(dates.snapshot.cutoff)), order_date
    )
    block_stats = (
        filter_before_cutoff(
            lines.filter(has_client_and_order_date()), dates.history_end
        )
        .groupBy("client_id", day_block(order_date))
        .agg(
            F.min(order_date).alias("first_line"),
            trailing_year_sales(dates.anchor, year_days).alias("sales"),
            F.min(purchase_date).alias("first_day"),
            F.max(purchase_date).alias("last_day"),
            count_distinct_days_in_block(purchase_date).alias("purchase_days"),
        )
    )
    client_stats = block_stats.groupBy("client_id").agg(
        client_tenure(F.min("first_line"), dates.anchor, year_days).alias(
            "nr_days_client"
        ),
        F.sum("sales").cast(MONEY_TYPE).alias("sales_last_year"),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
        F.expr("sum(purchase_days) AS purchase_days"),
    )
    return (
        impute_cadence(with_cadence(client_stats))
        .filter(F.col("last_day") >= day_literal(dates.snapshot.window_start))
        .selectExpr(
            "client_id", "nr_days_client", "sales_last_year", "avg_time_purchase"
        )
        .withColumn("potential_revenue", potential_revenue(year_days))
    )


def backtest_valuation(
    lines: DataFrame, valuations: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Report actual sales in the label period by potential revenue decile, highest first.

    Sales are net of returns. ``captured_share`` is their cumulative share from the top decile down.
    """
    outcomes = (
        filter_time_window(
            lines.filter(has_client_and_order_date()),
            snapshot.cutoff,
            snapshot.label_end,
        )
        .groupBy("client_id")
        .agg(
            money_sum("sales_net").alias("sales"),
            F.bool_or(is_purchase()).alias("stayed"),
        )
    )
    clients = valuations.filter("potential_revenue IS NOT NULL").select(
        "client_id", "potential_revenue"
    )
    ranked = in_order(clients, [F.desc("potential_revenue"), "client_id"])
    sales = F.sum("realised_sales")
    captured_share = safe_divide(
        sales.over(global_summary_window("decile")), sales.over(global_summary_window())
    )
    return (
        ranked.running_totals(place=F.lit(1))
        .join(outcomes, "client_id", "left")
        .groupBy(F.expr("int(10 * (place - 1) DIV place_total) + 1").alias("decile"))
        .agg(
            F.expr("count(*) AS client_count"),
            F.expr("count_if(stayed IS NOT TRUE) AS churned"),
            F.expr("sum(potential_revenue) AS potential_revenue"),
            money_sum("sales").alias("realised_sales"),
            F.expr("avg(double(sales)) FILTER (WHERE stayed) AS mean_retained_sales"),
        )
        .withColumn("captured_share", captured_share)
    )
