"""Client lifecycle metrics: acquisition, retention, churn and win-back over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.functions.days import day_literal, month_number, add_days
from holdfast.functions.lines import is_ordered_between
from holdfast.functions.numbers import money_sum, null_to_zero, safe_divide
from holdfast.operators.cadence import (
    block_merge_aggregates,
    adjacent_purchase_days,
    aggregate_purchase_blocks,
)
from holdfast.operators.folds import Snapshot
from holdfast.operators.lines import filter_before_cutoff, filter_client_purchases
from holdfast.operators.ordering import global_summary_window


def build_activity_spells(lines: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Sessionize each client's purchases into spells, split at gaps longer than ``horizon`` days.

    A spell's ``outcome`` is ``won_back`` if another follows, ``churned`` if the horizon has passed
    since its last day, and otherwise ``active``.
    """
    as_of_date = filter_client_purchases(lines).agg(F.max("date_order")).scalar()
    next_spell = F.lead("spell_no").over(
        Window.partitionBy("client_id").orderBy("spell_no")
    )
    outcome = (
        F.when(F.col("followed"), "won_back")
        .when(F.datediff(as_of_date, "last_day") >= horizon, "churned")
        .otherwise("active")
    )
    spells = _sessionize_purchases(lines, horizon).withColumn(
        "followed", next_spell.isNotNull()
    )
    return spells.withColumn("outcome", outcome).drop("followed")


def _sessionize_purchases(lines: DataFrame, horizon: int) -> DataFrame:
    # Sessionize blocks, not days: no gap in a block of at most ``horizon`` days can end a spell.
    blocks = aggregate_purchase_blocks(
        filter_client_purchases(lines), block_days=horizon
    )
    client_window = Window.partitionBy("client_id").orderBy("block")
    starts_new_spell = (
        F.datediff("first_day", F.lag("last_day").over(client_window)) > horizon
    )
    return (
        blocks.withColumn("after_a_break", starts_new_spell)
        .withColumn(
            "spell_no",
            (F.count_if("after_a_break").over(client_window) + 1).cast("int"),
        )
        .groupBy("client_id", "spell_no")
        .agg(*block_merge_aggregates())
    )


def daily_active_client_changes(
    lines: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Count the active, new, won-back and lapsed clients for every calendar day.

    A client is active if it purchased within the horizon. The active count is a running sum of two
    events per spell: +1 on its first day and -1 ``horizon`` days after its last.
    """
    events = _sessionize_purchases(lines, horizon).selectExpr(
        "last_day",
        f"""stack(2, first_day, IF(spell_no = 1, 'new', 'won_back'),
                     date_add(last_day, {horizon}), 'lapsed') AS (day, movement)""",
    )
    movements = ("new", "won_back", "lapsed")
    daily_counts = events.groupBy("day").agg(
        F.max("last_day").alias("last_day"),
        *[F.expr(f"count_if(movement = '{name}') AS {name}") for name in movements],
    )
    as_of_date = F.max("last_day").over(global_summary_window())
    day_before_next_event = F.date_sub(
        F.lead("day").over(global_summary_window().orderBy("day")), 1
    )
    active_count = F.sum(F.expr("new + won_back - lapsed")).over(
        global_summary_window("day")
    )
    return (
        daily_counts.withColumn("active_clients", active_count)
        .withColumn("holds_until", F.least(day_before_next_event, as_of_date))
        .filter("day <= holds_until")
        .withColumn("calendar_day", F.explode(F.sequence("day", "holds_until")))
        .selectExpr(
            "calendar_day",
            "active_clients",
            *[
                f"IF(calendar_day = day, {name}, 0) AS {name}_clients"
                for name in movements
            ],
        )
    )


def revenue_bridge(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Break down the change in purchase revenue between a snapshot's window and the previous one.

    Each client with a purchase in either window is assigned one ``movement``: ``new``,
    ``won_back``, ``expanded``, ``steady``, ``contracted`` or ``churned``. The changes per movement
    sum to the total change.
    """
    previous_start = add_days(snapshot.window_start, -snapshot.horizon)
    amount = F.col("sales_net")
    order_date = F.col("date_order")
    client_sales = (
        filter_before_cutoff(filter_client_purchases(lines), snapshot.cutoff)
        .groupBy("client_id")
        .agg(
            F.sum(
                F.when(
                    is_ordered_between(previous_start, snapshot.window_start), amount
                )
            ).alias("was"),
            F.sum(F.when(is_ordered_between(*snapshot.window), amount)).alias("now"),
            F.bool_or(order_date < day_literal(previous_start)).alias("bought_earlier"),
        )
    )
    movement = F.expr("""CASE WHEN now IS NULL THEN 'churned'
                WHEN was IS NULL THEN IF(bought_earlier, 'won_back', 'new')
                WHEN now > was THEN 'expanded' WHEN now < was THEN 'contracted'
                ELSE 'steady' END""")
    return (
        client_sales.dropna("all", subset=["was", "now"])
        .groupBy(movement.alias("movement"))
        .agg(
            F.count("*").alias("client_count"),
            money_sum("was").alias("previous_sales"),
            money_sum("now").alias("current_sales"),
            money_sum(null_to_zero("now") - null_to_zero("was")).alias("sales_change"),
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that purchases in each later month."""
    # The number of calendar months bounds both the rows per client and each cohort's map size.
    client_months = (
        filter_client_purchases(lines)
        .select("client_id", month_number("date_order").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    )
    cohorts = (
        client_months.groupBy("cohort", "month")
        .count()
        .withColumn("latest_month", F.max("month").over(global_summary_window()))
        .groupBy("cohort", "latest_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "buyers"
            )
        )
    )
    return (
        cohorts.withColumn("month", F.explode(F.sequence("cohort", "latest_month")))
        .selectExpr(
            "make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month",
            "month - cohort AS months_since",
            "buyers[cohort] AS cohort_size",
            "coalesce(buyers[month], 0) AS buying_clients",
        )
        .withColumn("retention", safe_divide("buying_clients", "cohort_size"))
    )


def repurchase_survival(lines: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the number of days until the next purchase.

    The interval after a client's last purchase is right-censored and stays in the risk set for its
    observed duration. Excluding it would overestimate the repurchase rate.
    """
    interval_counts = (
        adjacent_purchase_days(lines)
        .selectExpr(
            "datediff(next_day, date_order) AS gap",
            "IF(next_day IS NULL, date_order, NULL) AS open_since",
        )
        .groupBy("gap", "open_since")
        .agg(F.count("*").alias("waits"), F.count("gap").alias("repurchases"))
    )
    censored_days = F.datediff(
        F.max("open_since").over(global_summary_window()), "open_since"
    )
    survival = F.product(F.expr("1 - repurchases / at_risk")).over(
        global_summary_window("wait_days")
    )
    return (
        interval_counts.withColumn("wait_days", F.coalesce("gap", censored_days))
        .groupBy("wait_days")
        .agg(F.sum("waits").alias("waits"), F.sum("repurchases").alias("repurchases"))
        .withColumn(
            "at_risk", F.sum("waits").over(global_summary_window(F.desc("wait_days")))
        )
        .filter("repurchases > 0")
        .select("wait_days", "at_risk", "repurchases", survival.alias("survival"))
    )
