"""Point-in-time churn features and labels, for any number of snapshots in one scan.

Snapshot dates split the calendar into periods that never cross a feature or label window boundary.

1. Aggregate sales lines by client and period. This is the only step that processes every line,
   and it removes skew: a client with a third of the lines yields no more rows than any other.
2. Map each period's totals to the few snapshots that need them: those whose feature or label
   window covers the period, and the first snapshot after it, as an increment to its history.
3. Compute each client's full history as a running sum of those increments over its snapshots.

The cost is therefore linear rather than quadratic in the number of snapshots, and no data dated
on or after a cutoff leaks into that snapshot's features.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.config import CHANNELS, HORIZON_DAYS
from holdfast.functions.constants import typed_literal
from holdfast.functions.days import (
    Day,
    day_block,
    day_literal,
    count_distinct_days_in_block,
    floored_mean_gap,
    period_number,
    add_days,
)
from holdfast.functions.lines import (
    channel_columns,
    channel_counts,
    is_purchase,
    is_return,
)
from holdfast.functions.numbers import MONEY_TYPE, safe_divide
from holdfast.operators.folds import Snapshot, get_latest_purchase_date
from holdfast.operators.lines import filter_before_cutoff, filter_client_activity
from holdfast.operators.totals import (
    PURCHASE_MEASURES,
    purchase_aggregates,
    history_share_columns,
)
from holdfast.session import scans_split, shuffles_split
from holdfast.workspace import materialize

# Columns that identify the snapshot a row belongs to.
SNAPSHOT_COLUMNS = ("horizon_days", "fold", "split")

_WINDOW_MEASURES = (*PURCHASE_MEASURES, "returns")
_HISTORY_MEASURES = (*_WINDOW_MEASURES, "purchase_days")

# Spark sizes tasks by compressed bytes, but the totals take 10-25x as much memory once they are
# hashed, exploded per snapshot and sorted. Size tasks by input row count instead.
_LINES_PER_CLIENT_TASK = 500_000
_LINES_PER_SCAN_TASK = 2_000_000


def feature_types(channels: Sequence[str] = CHANNELS) -> dict[str, str]:
    """Return an ordered mapping of feature names to Spark SQL types."""
    return {
        "sales_net": MONEY_TYPE,
        "quantity": "double",
        **dict.fromkeys(channel_columns(channels), "bigint"),
        "perc_sales_net": "double",
        "perc_quantity": "double",
        "perc_nr_orders": "double",
        "avg_time_purchase": "double",
        "return_count": "bigint",
        "ret_pct": "double",
        "return_count_now": "bigint",
        "ret_pct_now": "double",
    }


def feature_columns(channels: Sequence[str] = CHANNELS) -> list[str]:
    """Return the feature column names in model input order."""
    return list(feature_types(channels))


def feature_schema(channels: Sequence[str] = CHANNELS) -> StructType:
    """Return the schema of an unlabelled feature table."""
    columns = {"cutoff": "date", "client_id": "bigint", **feature_types(channels)}
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )


def build_feature_snapshot(
    lines: DataFrame,
    cutoff: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the features as of ``cutoff``, by default the day after the latest purchase."""
    snapshot = Snapshot(cutoff or add_days(get_latest_purchase_date(lines), 1), horizon)
    return build_labelled_features(lines, [snapshot], channels).drop(
        *SNAPSHOT_COLUMNS, "churn"
    )


def build_labelled_features(
    lines: DataFrame, snapshots: Sequence[Snapshot], channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Build one labelled feature row per snapshot and client with a purchase in its window.

    * ``sales_net``, ``quantity``, ``channel_*``: purchase totals in the feature window.
    * ``perc_*``: the window's share of all purchases before the cutoff.
    * ``avg_time_purchase``: the client's cadence (mean gap between purchase days). For clients
      with a single purchase day, it is imputed with the mean cadence of all clients at that
      cutoff, including inactive ones.
    * ``return_count``, ``ret_pct``: the number of return lines before the cutoff and their ratio
      to purchase lines. The ``_now`` variants cover only the feature window.
    * ``churn``: true if there is no purchase in the label window; null for unlabelled snapshots.

    The result is backed by a checkpoint, so it is cheap to read more than once.
    """
    snapshots = sorted(snapshots, key=lambda snapshot: snapshot.cutoff)
    row_filter = "nr_orders > 0 OR cadence IS DISTINCT FROM previous_cadence"
    with _partitions_sized_by_row_count(lines) as line_count:
        totals = materialize(
            _aggregate_client_totals(lines, line_count, snapshots, channels).filter(
                row_filter
            )
        )
    mean_cadence = typed_literal(
        _compute_mean_cadences(totals, len(snapshots)), "array<double>"
    )
    features = _label_active_clients(totals, snapshots).withColumns(
        {
            **history_share_columns(),
            "avg_time_purchase": F.coalesce("cadence", mean_cadence[F.col("snapshot")]),
            "return_count": F.col("history_returns"),
            "ret_pct": safe_divide("history_returns", "history_nr_orders"),
            "return_count_now": F.col("returns"),
            "ret_pct_now": safe_divide("returns", "nr_orders"),
        }
    )
    return features.selectExpr(
        *SNAPSHOT_COLUMNS, "client_id", "cutoff", *feature_columns(channels), "churn"
    )


def build_snapshot_labels(lines: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Build the rows and labels of :func:`build_labelled_features` without computing features."""
    snapshots = sorted(snapshots, key=lambda snapshot: snapshot.cutoff)
    earliest_start = day_literal(min(snapshot.window_start for snapshot in snapshots))
    recent_lines = lines.filter(F.col("date_order") >= earliest_start)
    with _partitions_sized_by_row_count(recent_lines) as line_count:
        buyers = _aggregate_client_totals(
            recent_lines, line_count, snapshots, channels=()
        ).filter("nr_orders > 0")
        totals = materialize(
            buyers.select("client_id", "snapshot", "nr_orders", "bought_again")
        )
    return _label_active_clients(totals, snapshots).select(
        *SNAPSHOT_COLUMNS, "client_id", "cutoff", "churn"
    )


@contextmanager
def _partitions_sized_by_row_count(lines: DataFrame) -> Iterator[int]:
    """Size scan and shuffle partitions by the row count of ``lines``, and yield that count."""
    spark = lines.sparkSession
    line_count = lines.count()
    num_partitions = line_count // _LINES_PER_SCAN_TASK
    with scans_split(spark, num_partitions), shuffles_split(spark, num_partitions):
        yield line_count


def _aggregate_client_totals(
    lines: DataFrame,
    line_count: int,
    snapshots: Sequence[Snapshot],
    channels: Sequence[str],
) -> DataFrame:
    """Aggregate window and history totals for each client and each snapshot its lines map to."""
    boundaries = sorted(
        {day for s in snapshots for day in (*s.window, s.label_end) if day}
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    snapshot_periods = (
        _aggregate_period_totals(lines, boundaries, channels)
        .repartition(
            max(parallelism, line_count // _LINES_PER_CLIENT_TASK), "client_id"
        )
        .select(
            "*",
            F.inline(_map_periods_to_snapshots(snapshots, boundaries)[F.col("period")]),
        )
    )
    window_cols = [*_WINDOW_MEASURES, *channel_columns(channels)]
    snapshot_totals = snapshot_periods.groupBy("client_id", "snapshot").agg(
        *[
            F.expr(f"sum({name}) FILTER (WHERE in_window) AS {name}")
            for name in window_cols
        ],
        *[
            F.expr(f"sum({n}) FILTER (WHERE extends) AS history_{n}")
            for n in _HISTORY_MEASURES
        ],
        F.expr("min(first_day) FILTER (WHERE extends) AS first_day"),
        F.expr("max(last_day) FILTER (WHERE extends) AS last_day"),
        F.expr("bool_or(in_label AND nr_orders > 0) AS bought_again"),
    )

    client_window = Window.partitionBy("client_id").orderBy("snapshot")
    history = {
        f"history_{n}": F.sum(f"history_{n}").over(client_window)
        for n in _HISTORY_MEASURES
    }
    cadence = floored_mean_gap(
        F.min("first_day").over(client_window),
        F.max("last_day").over(client_window),
        history["history_purchase_days"],
    )
    return (
        snapshot_totals.withColumns({**history, "cadence": cadence})
        .withColumn("previous_cadence", F.lag("cadence").over(client_window))
        .drop("first_day", "last_day", "history_purchase_days")
    )


def _aggregate_period_totals(
    lines: DataFrame, boundaries: Sequence[Day], channels: Sequence[str]
) -> DataFrame:
    """Aggregate by client and period, splitting long periods into blocks to count distinct days."""
    purchase_day = F.when(is_purchase(), F.col("date_order"))
    return (
        filter_before_cutoff(filter_client_activity(lines), boundaries[-1])
        .groupBy(
            "client_id",
            period_number("date_order", boundaries).alias("period"),
            day_block("date_order").alias("block"),
        )
        .agg(
            *purchase_aggregates(is_purchase()),
            *channel_counts(channels, is_purchase()),
            F.count_if(is_return()).alias("returns"),
            count_distinct_days_in_block(purchase_day).alias("purchase_days"),
            F.min(purchase_day).alias("first_day"),
            F.max(purchase_day).alias("last_day"),
        )
    )


def _map_periods_to_snapshots(
    snapshots: Sequence[Snapshot], boundaries: Sequence[Day]
) -> Column:
    """Build an array literal mapping each period to the snapshots that use it, with usage flags."""
    period_mappings = []
    for period_end in boundaries:
        day = add_days(period_end, -1)
        next_snapshot_index = next(
            (i for i, s in enumerate(snapshots) if day < s.cutoff), None
        )
        entries = []
        for index, snapshot in enumerate(snapshots):
            flags = {
                "extends": index == next_snapshot_index,
                "in_window": snapshot.window_start <= day < snapshot.cutoff,
                "in_label": snapshot.cutoff
                <= day
                < (snapshot.label_end or snapshot.cutoff),
            }
            if any(flags.values()):
                entries.append({"snapshot": index, **flags})
        period_mappings.append(entries)
    entry_type = (
        "struct<snapshot int, extends boolean, in_window boolean, in_label boolean>"
    )
    return typed_literal(period_mappings, f"array<array<{entry_type}>>")


def _compute_mean_cadences(
    totals: DataFrame, snapshot_count: int
) -> list[float | None]:
    """Compute the mean cadence across all clients at each snapshot.

    An inactive client has no row for a snapshot but its last known cadence still counts, so the
    means are accumulated from per-snapshot deltas.
    """
    deltas = totals.groupBy("snapshot").agg(
        F.expr("sum(coalesce(cadence, 0) - coalesce(previous_cadence, 0))"),
        F.expr("count(cadence) - count(previous_cadence)"),
    )
    deltas_by_snapshot = {
        snapshot: (days, clients) for snapshot, days, clients in deltas.collect()
    }
    means, cadence_sum, client_count = [], 0, 0
    for snapshot in range(snapshot_count):
        sum_delta, count_delta = deltas_by_snapshot.get(snapshot, (0, 0))
        cadence_sum = cadence_sum + sum_delta
        client_count = client_count + count_delta
        means.append(cadence_sum / client_count if client_count else None)
    return means


def _label_active_clients(
    totals: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Filter to rows with a purchase in the window; add snapshot metadata and the churn label."""
    snapshot_metadata = typed_literal(
        [
            {
                "horizon_days": snapshot.horizon,
                "fold": snapshot.fold,
                "split": snapshot.split,
                "cutoff": snapshot.cutoff,
                "labelled": snapshot.label_end is not None,
            }
            for snapshot in snapshots
        ],
        "array<struct<horizon_days int, fold int, split string, cutoff date, labelled boolean>>",
    )
    return (
        totals.filter("nr_orders > 0")
        .withColumn("description", snapshot_metadata[F.col("snapshot")])
        .selectExpr(
            "*",
            "description.*",
            "IF(description.labelled, NOT bought_again, NULL) AS churn",
        )
    )
