"""Distributed running totals, ranks and exact quantiles for data too large to sort in one task.

An unpartitioned window, or one partitioned by a few large groups, sorts each group in a single
task. This module range-partitions the data instead. Each *piece*, the rows of one group within one
partition, is accumulated locally and then offset by the totals of the preceding pieces.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.workspace import materialize

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_EARLIER = (Window.unboundedPreceding, -1)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows in a fixed order within each group. Created by :func:`in_order`."""

    rows: DataFrame
    groups: tuple[str, ...]
    ranges: int

    def running_totals(self, **terms: Column) -> DataFrame:
        """Add an inclusive running total and a group total for each term.

        The output columns are ``<name>`` and ``<name>_total`` respectively. Terms must not be
        null. A running total of ``lit(1)`` gives 1-based row numbers.
        """
        piece_window = self._within_piece()
        group_window = self._across_pieces()
        sums = {}
        local_columns = {}
        cross_piece_columns = {}
        for name, term in terms.items():
            sums[name] = F.sum(term)
            local_columns[f"_{name}"] = sums[name].over(
                piece_window.rowsBetween(*_SO_FAR)
            )
            local_columns[f"_{name}_piece"] = sums[name].over(
                piece_window.rowsBetween(*_WHOLE)
            )
            cross_piece_columns[f"_{name}_before"] = F.sum(name).over(
                group_window.rowsBetween(*_EARLIER)
            )
            cross_piece_columns[f"_{name}_group"] = F.sum(name).over(
                group_window.rowsBetween(*_WHOLE)
            )
        return self._combine(local_columns, sums, cross_piece_columns).selectExpr(
            *[
                f"`{name}`"
                for name in self.rows.columns
                if name not in ("_range", "_row")
            ],
            *[f"coalesce(_{name}_before, 0) + _{name} AS {name}" for name in terms],
            *[
                f"coalesce(_{name}_group, _{name}_piece) AS {name}_total"
                for name in terms
            ],
        )

    def until(self, term: Column, total: float) -> "OrderedRows":
        """Prune the partitions that start after the running sum of ``term`` reaches ``total``.

        Requires a non-negative term and no groups. Running totals of remaining rows are unchanged.
        """
        if self.groups:
            raise ValueError("only an order without groups can be cut short")
        if self.ranges == 1:
            return self
        partition_sums = dict(self.rows.groupBy("_range").agg(F.sum(term)).collect())
        offsets = accumulate(
            partition_sums.get(index, 0) for index in range(self.ranges - 1)
        )
        num_partitions = 1 + sum(offset < total for offset in offsets)
        return replace(
            self,
            rows=self.rows.filter(F.col("_range") < num_partitions),
            ranges=num_partitions,
        )

    def with_next(self, name: str, value: Column) -> "OrderedRows":
        """Add the next row's ``value`` in each group, like ``lead``. ``value`` must not be null."""
        df = self._combine(
            local={name: F.lead(value).over(self._within_piece())},
            per_piece={"_first": F.min_by(value, "_row")},
            handed_over={"_next": F.lead("_first").over(self._across_pieces())},
        )
        return replace(
            self, rows=df.withColumn(name, F.coalesce(name, "_next")).drop("_next")
        )

    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy("_range", *self.groups).orderBy("_row")

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy("_range")

    def _combine(
        self,
        local: Mapping[str, Column],
        per_piece: Mapping[str, Column],
        handed_over: Mapping[str, Column],
    ) -> DataFrame:
        """Add ``local`` window columns, and ``handed_over`` ones over ``per_piece`` aggregates.

        The latter are null for single-piece groups. Only a partition's first and last groups can
        span partitions, so at most two rows per partition are broadcast, regardless of group count.
        """
        piece_count = F.count("*").over(self._across_pieces().rowsBetween(*_WHOLE))
        boundary_values = (
            self.rows.groupBy("_range", *self.groups)
            .agg(
                F.min("_row").alias("_piece"),
                *[c.alias(name) for name, c in per_piece.items()],
            )
            .withColumns({**handed_over, "_pieces": piece_count})
            .filter("_pieces > 1")
            .selectExpr("_piece", *handed_over)
        )
        piece_id = F.min("_row").over(self._within_piece().rowsBetween(*_SO_FAR))
        # The window's default hash partitioning would put several ranges in one task, causing skew.
        df = self.rows.repartitionById(self.ranges, "_range")
        df = df.withColumns({**local, "_piece": piece_id})
        return df.join(F.broadcast(boundary_values), "_piece", "left").drop("_piece")


def in_order(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition and sort rows within ``groups``. A large group spans many partitions.

    Large sets of tied rows are split too, using the source partition ID as a tiebreaker. The
    relative order of tied rows is arbitrary.
    """
    sort_keys = [*groups, *order, "_range"]
    tagged = rows.withColumn("_range", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds are resampled on every execution of the plan; checkpoint to keep them stable.
    position_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    checkpointed = materialize(partitioned.withColumns(position_columns))
    return OrderedRows(
        checkpointed, tuple(groups), max(1, checkpointed.rdd.getNumPartitions())
    )


def rank_distinct_values(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rank each group's distinct numbers in ascending order, given ``value`` and ``copies``.

    ``rank`` is the inclusive cumulative count, ``rank_total`` the total count and ``amount_total``
    the count-weighted sum of values. A null value with zero copies preserves an empty group.
    """
    return in_order(counts, ["value"], groups).running_totals(
        rank=F.col("copies"), amount=F.expr("coalesce(value * copies, 0)")
    )


def exact_quantile(share: float) -> Column:
    """Build a linearly interpolated quantile aggregate over :func:`rank_distinct_values` output.

    The zero-based position ``share * (n - 1)`` uses integer arithmetic, so a quantile that falls
    on a value returns exactly that value.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not {share}")
    numerator, denominator = (
        Fraction(share).limit_denominator(100_000).as_integer_ratio()
    )
    scaled_position = f"({numerator} * (rank_total - 1))"
    lower = F.expr(
        f"min(value) FILTER (WHERE rank > {scaled_position} DIV {denominator})"
    )
    upper = F.expr(
        f"min(value) FILTER (WHERE rank > {scaled_position} DIV {denominator} + 1)"
    )
    fraction = F.expr(f"max({scaled_position} % {denominator}) / {denominator}")
    skip_interpolation = (fraction == 0) | (lower == upper)
    return F.when(skip_interpolation, lower).otherwise(
        lower + fraction * (upper - lower)
    )


def global_summary_window(*order: Column | str) -> WindowSpec:
    """Return an unpartitioned window for summaries whose size does not grow with the input.

    Suitable for tables with one row per calendar day or threshold, for example. With ``order``,
    the frame ends at the current row. Use :func:`in_order` for client-level data.
    """
    if not order:
        return Window.partitionBy()
    return Window.orderBy(*order).rowsBetween(*_SO_FAR)
