"""Time-based splits of sales history into feature and label windows.

With horizon ``H``, latest purchase ``M`` and test cutoff ``T = M - H``::

                T-2H          T-H            T             M
    ... history --|------------|-------------|-------------|
    train         [  features  )[   label    )
    test                       [  features   )[   label    ]
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import FOLDS, HORIZON_DAYS
from holdfast.errors import NotEnoughHistoryError
from holdfast.functions.days import Day, first_of_next_month, add_days
from holdfast.operators.lines import filter_client_purchases

# Sentinel for the latest purchase date when there are no purchases. It predates every sales line,
# so any period derived from it is empty.
NO_PURCHASE_DATE = add_days(date.min, -1)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of clients at the start of ``cutoff``, with an optional label window.

    It covers clients with a purchase in ``[window_start, cutoff)``. A client churns if it has no
    purchase in ``[cutoff, label_end)``. Without a ``label_end``, the snapshot is unlabelled.
    """

    cutoff: Day
    horizon: int = HORIZON_DAYS
    label_end: Day | None = None
    fold: int | None = None
    split: str | None = None

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(
                f"the horizon must be at least one day, not {self.horizon}"
            )

    @property
    def window_start(self) -> Day:
        return add_days(self.cutoff, -self.horizon)

    @property
    def window(self) -> tuple[Day, Day]:
        return self.window_start, self.cutoff


@dataclass(frozen=True)
class Fold:
    """A pair of train and test snapshots using data up to and including ``last_purchase``."""

    last_purchase: Day
    horizon: int = HORIZON_DAYS
    number: int = 0

    @property
    def test(self) -> Snapshot:
        """The test snapshot.

        Its label window includes ``last_purchase``, so it is one day longer than the train one.
        """
        cutoff = add_days(self.last_purchase, -self.horizon)
        return Snapshot(
            cutoff, self.horizon, add_days(self.last_purchase, 1), self.number, "test"
        )

    @property
    def train(self) -> Snapshot:
        test = self.test
        return Snapshot(
            test.window_start, self.horizon, test.cutoff, self.number, "train"
        )

    @property
    def current(self) -> Snapshot:
        """The unlabelled snapshot whose cutoff is the day after ``last_purchase``."""
        return Snapshot(
            add_days(self.last_purchase, 1), self.horizon, None, self.number, "current"
        )


def get_fold_snapshots(folds: Sequence[Fold]) -> list[Snapshot]:
    """Return the train and test snapshots of all folds."""
    return [snapshot for fold in folds for snapshot in (fold.train, fold.test)]


def get_latest_purchase_date(lines: DataFrame) -> Day:
    """Return the latest purchase date of any known client, ignoring return lines."""
    return (
        filter_client_purchases(lines).agg(F.max("date_order")).first()[0]
        or NO_PURCHASE_DATE
    )


def get_purchase_dates(lines: DataFrame) -> list[date]:
    """Return the sorted, distinct purchase dates of known clients.

    There is at most one row per calendar day, so the result is safe to collect.
    """
    rows = filter_client_purchases(lines).select("date_order").distinct().collect()
    return sorted(row.date_order for row in rows)


def build_latest_fold(lines: DataFrame, horizon: int = HORIZON_DAYS) -> Fold:
    """Build the fold whose test label window ends on the latest purchase date."""
    return Fold(get_latest_purchase_date(lines), horizon)


def split_dates(lines: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the latest fold's boundary dates as one row, all null if there are no purchases."""
    last_purchase = F.max("date_order")
    return filter_client_purchases(lines).agg(
        F.date_sub(last_purchase, 3 * horizon).alias("train_window_start"),
        F.date_sub(last_purchase, 2 * horizon).alias("train_cutoff"),
        F.date_sub(last_purchase, horizon).alias("test_cutoff"),
        last_purchase.alias("last_purchase_date"),
    )


def build_rolling_folds(
    lines: DataFrame, count: int = FOLDS, horizon: int = HORIZON_DAYS
) -> list[Fold]:
    """Build rolling backtest folds, most recent first.

    Each fold ends on the last purchase date before the previous fold's test cutoff. Days without
    purchases lengthen the step, so there is no fixed stride.
    """
    if count < 1:
        raise ValueError(f"a backtest needs at least one fold, not {count}")
    purchase_dates = get_purchase_dates(lines)
    folds = []
    for fold_number in range(count):
        if not purchase_dates:
            raise NotEnoughHistoryError(
                "history runs out at fold 0: the lines hold no purchase"
            )
        fold = Fold(purchase_dates[-1], horizon, fold_number)
        for snapshot in (fold.test, fold.train):
            start, end = snapshot.window
            if bisect_left(purchase_dates, start) == bisect_left(purchase_dates, end):
                raise NotEnoughHistoryError(
                    f"history runs out at fold {fold_number}: nobody bought in its {snapshot.split} "
                    f"window from {start} until {end}; use fewer folds or a shorter horizon"
                )
        folds.append(fold)
        purchase_dates = purchase_dates[: bisect_left(purchase_dates, fold.test.cutoff)]
    return folds


def build_monthly_snapshots(
    lines: DataFrame, horizon: int = HORIZON_DAYS
) -> list[Snapshot]:
    """Build a snapshot per month start with active clients, up to the day after the last sale."""
    purchase_dates = get_purchase_dates(lines)
    cutoffs = set()
    for purchase_date in purchase_dates:
        cutoff = first_of_next_month(purchase_date)
        while cutoff <= min(
            add_days(purchase_date, horizon), add_days(purchase_dates[-1], 1)
        ):
            cutoffs.add(cutoff)
            cutoff = first_of_next_month(cutoff)
    return [Snapshot(cutoff, horizon) for cutoff in sorted(cutoffs)]
