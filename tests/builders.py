"""Helpers for building small DataFrames and files in tests."""

from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.operators import joins
from holdfast.schemas import DELIVERED_LINES
from holdfast.sources import delimited, folders


def table(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples and a schema given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def day(value) -> date | None:
    """Convert an ISO string or a day offset from 2024-01-01 to a date."""
    if isinstance(value, int):
        return date(2024, 1, 1) + timedelta(value)
    return date.fromisoformat(value) if isinstance(value, str) else value


def line(
    client_id, order_date, amount=10, quantity=1.0, channel="web", loaded=None
) -> tuple:
    """Build a ``DELIVERED_LINES`` row. The load date defaults to the order date."""
    sales_net = None if amount is None else Decimal(str(amount))
    load_date = day(order_date if loaded is None else loaded)
    return (
        day(order_date),
        None,
        1,
        client_id,
        sales_net,
        quantity,
        channel,
        1,
        load_date,
    )


def make_lines_df(spark, rows) -> DataFrame:
    """Create a DataFrame from rows built with :func:`line`."""
    return table(spark, DELIVERED_LINES, rows)


def write_text_files(output_dir: Path, archive_rows) -> str:
    """Reconstruct text files from (file name, line number, text) rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lines_by_file = {}
    for name, _, text in sorted(archive_rows):
        lines_by_file.setdefault(name, []).append(text + "\n")
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text("".join(lines), encoding="utf-8")
    return str(output_dir)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def cluster_conditions(spark):
    """Force large-table code paths on small tables: many splits and ranges, no broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with (
        session_settings(spark, settings),
        patch.object(joins, "BROADCAST_BYTES", 0),
        patch.object(delimited, "FILE_TABLE_BYTES", 0),
    ):
        yield


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_marker(number: int):
    """Simulate a crash after the job writes its data but before it creates its n-th marker file."""
    original_touch = folders.touch
    call_counter = count(1)

    def touch_or_raise(spark, path, text=""):
        if next(call_counter) == number:
            raise Stopped
        original_touch(spark, path, text)

    with patch.object(folders, "touch", touch_or_raise):
        yield


@contextmanager
def stop_before_file(name: str):
    """Simulate a crash just before any job creates the marker file ``name``."""
    original_touch = folders.touch

    def touch_or_raise(spark, path, text=""):
        if Path(path).name == name:
            raise Stopped
        original_touch(spark, path, text)

    with patch.object(folders, "touch", touch_or_raise):
        yield


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


# Six clients covering the window boundary cases. With a 60-day horizon and the latest purchase
# on 2024-06-29, the test cutoff is 2024-04-30 and the train cutoff is 2024-03-01.
BOUNDARY_LINES = [
    # Purchases on the first day of both windows; retained only on the label window's last day.
    line(1, "2024-01-01", 100, 1.0),
    line(1, "2024-03-01", 200, 2.0),
    line(1, "2024-03-01", 100, 1.0, "store"),
    line(1, "2024-04-29", 100, 1.0),
    line(1, "2024-06-29", 50, 1.0),
    # One purchase and several returns; the last return does not count as retention.
    line(2, "2024-03-11", 80, 2.0, "store"),
    line(2, "2024-03-12", -10, 1.0, "store"),
    line(2, "2024-03-13", -20, 1.0, "store"),
    line(2, "2024-05-30", -5, 1.0, "store"),
    # A zero amount is not a purchase, so this client is dormant at the test cutoff.
    line(3, "2023-12-12", 40, 1.0),
    line(3, "2024-01-11", 60, 3.0),
    line(3, "2024-03-06", 0, 1.0),
    # One return and no purchases.
    line(4, "2024-03-21", -30, 1.0),
    # Null channel and zero quantity, then another purchase exactly on the cutoff.
    line(5, "2024-03-31", 50, 0.0, None),
    line(5, "2024-04-30", 10, 1.0),
    # Over a year of history, and a return after the latest purchase in the dataset.
    line(6, "2022-11-27", 500, 5.0, "store"),
    line(6, "2024-01-21", -100, 1.0, "store"),
    line(6, "2024-01-31", 100, 1.0, "store"),
    line(6, "2024-04-10", 400, 4.0),
    line(6, "2024-07-04", -10, 1.0),
]
