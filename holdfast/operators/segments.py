"""Churn breakdowns by client segment, branch and product family."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.functions.lines import is_purchase, is_ordered_between
from holdfast.functions.numbers import money_sum, safe_divide
from holdfast.operators.folds import Snapshot
from holdfast.operators.joins import lookup_join
from holdfast.operators.lines import (
    filter_client_activity,
    filter_client_purchases,
    filter_time_window,
)
from holdfast.operators.sets import active_clients, churn_count_aggregates, churn_label
from holdfast.workspace import materialize, materialize_coalesced

# Labels for a null dimension value and for a dimension rolled up in a subtotal.
UNKNOWN_SEGMENT = "(unknown)"
ALL_SEGMENTS = "(all)"


def get_primary_branches(lines: DataFrame) -> DataFrame:
    """Return each client's ``branch_id`` with the most purchase lines; ties go to the lower ID."""
    return (
        filter_client_purchases(lines)
        .filter("branch_id IS NOT NULL")
        .groupBy("client_id", "branch_id")
        .agg(F.count("*").alias("purchases"))
        .groupBy("client_id")
        .agg(F.expr("min(struct(-purchases, branch_id)).branch_id AS branch_id"))
    )


def with_product_family(
    lines: DataFrame, products: DataFrame, totals_of: DataFrame | None = None
) -> DataFrame:
    """Add ``product_family`` from the product catalogue, or null if it is missing.

    If ``lines`` aggregates ``totals_of``, it is computed only once, regardless of catalogue size.
    """
    families = products.select("product_id", "product_family")
    return lookup_join(lines, families, ["product_id"], totals_of=totals_of)


def count_product_families(
    lines: DataFrame, products: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Count the distinct product families each client purchased in the snapshot window."""
    purchases = filter_time_window(filter_client_purchases(lines), *snapshot.window)
    return (
        with_product_family(purchases.select("client_id", "product_id"), products)
        .groupBy("client_id")
        .agg(F.count_distinct("product_family").cast("int").alias("family_count"))
    )


def client_profiles(
    lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    branches: DataFrame,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one row per buyer with account, main branch and family, purchase history and churn."""
    purchases = filter_client_purchases(lines)
    by_product = purchases.groupBy("client_id", "product_id").agg(
        F.expr("min(date_order) AS first_purchase"),
        F.expr("max(date_order) AS last_purchase"),
        F.expr("sum(sales_net) AS revenue"),
    )
    history_aggregates = [
        F.expr("min(first_purchase) AS first_purchase"),
        F.expr("max(last_purchase) AS last_purchase"),
        money_sum("revenue").alias("revenue"),
    ]
    main_family = F.expr(
        "min(struct(-revenue, product_family)) FILTER (WHERE product_family IS NOT NULL)"
    )
    buyers = (
        with_product_family(by_product, products, totals_of=purchases)
        .groupBy("client_id", "product_family")
        .agg(*history_aggregates, F.expr("count(product_id) AS product_count"))
        .groupBy("client_id")
        .agg(
            *history_aggregates,
            F.expr("sum(product_count) AS product_count"),
            main_family["product_family"].alias("main_family"),
        )
    )
    primary_branches = lookup_join(
        get_primary_branches(lines),
        branches.select("branch_id", "sales_area"),
        ["branch_id"],
    )
    profiles = materialize_coalesced(
        buyers.join(primary_branches, "client_id", "left")
        .join(accounts.select("client_id", "trade", "size_band"), "client_id", "left")
        .selectExpr(
            "client_id",
            "trade",
            "size_band",
            "branch_id AS main_branch_id",
            "sales_area",
            "main_family",
            "first_purchase",
            "last_purchase",
            "revenue",
            "product_count",
        )
    )
    latest_purchase_date = profiles.agg(F.max("last_purchase")).scalar()
    return profiles.withColumn(
        "churn", F.datediff(latest_purchase_date, "last_purchase") > horizon
    )


def churn_by_segment(
    lines: DataFrame, accounts: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Aggregate churn and churners' window sales by trade and size, with subtotals and a total."""
    dimensions = ["trade", "size_band"]
    breakdown = F.expr("""CASE grouping_id() WHEN 0 THEN 'both' WHEN 1 THEN 'trade'
                              WHEN 2 THEN 'size_band' ELSE 'total' END AS breakdown""")
    return (
        active_clients(lines, snapshot)
        .join(accounts.select("client_id", *dimensions), "client_id", "left")
        .fillna(UNKNOWN_SEGMENT, dimensions)
        .cube(*dimensions)
        .agg(breakdown, *churn_count_aggregates(), _churned_sales())
        .fillna(ALL_SEGMENTS, dimensions)
        .selectExpr(
            "breakdown",
            *dimensions,
            "client_count",
            "churned",
            "churn_rate",
            "churned_sales",
        )
    )


def churn_by_branch(
    lines: DataFrame, branches: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Aggregate churn per branch, counting clients that only switched branches as ``moved``."""
    window_amount = F.when(is_ordered_between(*snapshot.window), F.col("sales_net"))
    client_branches = (
        filter_time_window(
            filter_client_purchases(lines), snapshot.window_start, snapshot.label_end
        )
        .groupBy("client_id", "branch_id")
        .agg(
            F.sum(window_amount).alias("sales_net"),
            churn_label(snapshot).alias("left_branch"),
        )
        .withColumn(
            "churn", F.bool_and("left_branch").over(Window.partitionBy("client_id"))
        )
    )
    client_count, churned_count, churn_rate = churn_count_aggregates()
    moved_count = F.expr("count_if(left_branch AND NOT churn) AS moved")
    by_branch = (
        client_branches.filter("branch_id IS NOT NULL AND sales_net IS NOT NULL")
        .groupBy("branch_id")
        .agg(client_count, churned_count, moved_count, churn_rate, _churned_sales())
    )
    return by_branch.join(branches, "branch_id", "left").selectExpr(
        "branch_id", "sales_area", *by_branch.columns[1:]
    )


def churn_by_product_family(
    lines: DataFrame, products: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Aggregate churn by product family and line kind, with ``lift`` over all active clients."""
    clients = materialize(active_clients(lines, snapshot).select("client_id", "churn"))
    overall_rate = clients.agg(F.expr("avg(int(churn))")).scalar()
    window_lines = filter_time_window(
        filter_client_activity(lines), *snapshot.window
    ).select(
        "client_id",
        "product_id",
        F.when(is_purchase(), "purchase").otherwise("return").alias("line_kind"),
    )
    return (
        with_product_family(window_lines, products)
        .fillna(UNKNOWN_SEGMENT, "product_family")
        .select("client_id", "product_family", "line_kind")
        .distinct()
        .join(clients, "client_id")
        .groupBy("product_family", "line_kind")
        .agg(*churn_count_aggregates())
        .withColumn("lift", safe_divide("churn_rate", overall_rate))
    )


def _churned_sales() -> Column:
    return money_sum(F.expr("IF(churn, sales_net, NULL)")).alias("churned_sales")
