"""Tests for loading delimited files. All malformed lines are synthetic."""

import csv
import gzip
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from holdfast.errors import SchemaError, SetupError, MalformedValueError
from holdfast.functions.text import split_fields
from holdfast.operators.lines import parse_order_date
from holdfast.plans import cadence, ingest
from holdfast.sources import delimited
from holdfast.sources.conforming import conform_sales
from holdfast.sources.delimited import RATING_FILES, SALES_FILES, load_files
from holdfast.sources.inputs import DataFolder, read_relationships, read_transactions
from holdfast.sources.recovery import recover_quarantined_lines
from holdfast.workspace import materialize
from tests.builders import (
    Stopped,
    day,
    physical_plan,
    session_settings,
    stop_before_file,
    table,
    write_text_files,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import (
    MALFORMED_LINES,
    SALES_HEADER,
    EDGE_CASE_LINES,
    make_edge_case_tables,
)


def write_sales_files(directory, raw_lines) -> str:
    rows = [
        ("a.csv", line_number, text)
        for line_number, text in enumerate([SALES_HEADER, *raw_lines])
    ]
    return write_text_files(directory, rows)


def test_each_line_is_parsed_or_quarantined_with_reason(spark, tmp_path):
    source = write_sales_files(
        tmp_path / "in", [*MALFORMED_LINES, "", *EDGE_CASE_LINES]
    )
    loaded = load_files(spark, source, str(tmp_path / "out"), SALES_FILES)
    assert_same_rows(
        loaded.accepted(), [("a.csv", *values) for values in EDGE_CASE_LINES.values()]
    )
    assert_same_rows(
        loaded.quarantined(),
        [("a.csv", text, *error) for text, error in MALFORMED_LINES.items()],
    )


@pytest.mark.parametrize(
    ("name", "file_format"),
    [("transaction_export", SALES_FILES), ("relation_export", RATING_FILES)],
)
def test_files_split_across_partitions_match_archive_load(
    spark, odd_dir, tmp_path, as_on_a_cluster, name, file_format
):
    # Skip headless.csv: a file on disk cannot be missing its first line.
    archive_rows = [
        row for row in make_edge_case_tables()[name] if row[0] != "headless.csv"
    ]
    input_dir = write_text_files(tmp_path / "in", archive_rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        from_files = load_files(spark, input_dir, str(tmp_path / "files"), file_format)
    from_archive = load_files(
        spark, f"{odd_dir}/{name}.parquet", str(tmp_path / "a"), file_format
    )
    assert_same_rows(
        from_files.lines(), from_archive.lines().filter("file_name != 'headless.csv'")
    )


@pytest.mark.parametrize(("extra_column", "scans"), [("note", 2), ("note2", 3)])
def test_scan_count_for_header_detection_and_parsing(
    spark, tmp_path, monkeypatch, extra_column, scans
):
    plans = []

    def capture_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(delimited, "materialize", capture_plan)
    (tmp_path / "r.csv").write_text(
        f"client_id,quali_relation,{extra_column}\n1,a,\n,b,\n" * 1500
    )
    parsed_df = delimited.parse_lines(
        delimited.read_text_lines(spark, str(tmp_path)), RATING_FILES
    )
    assert "".join([*plans, physical_plan(parsed_df)]).count("FileScan") == scans
    assert_same_rows(
        parsed_df.groupBy("status").count(), [("accepted", 3000), ("quarantined", 1499)]
    )


def test_files_with_same_name_use_their_own_headers(spark, tmp_path):
    write_text_files(
        tmp_path / "north", [("r.csv", 1, "client_id,quali_relation\r\n1,2\r")]
    )
    write_text_files(
        tmp_path / "south", [("r.csv", 1, "﻿quali_relation,client_id\n3,4")]
    )
    (tmp_path / "r.csv.gz").write_bytes(gzip.compress(b"client_id,quali_relation\n5,6"))
    assert_same_rows(
        read_relationships(spark, str(tmp_path)), [(1, "2"), (4, "3"), (5, "6")]
    )


def test_table_round_trips_through_csv(spark, small_dir, tmp_path):
    not_read_as_null = "NOT isnan(quantity) AND order_channel != ''"
    lines_df = DataFolder(spark, small_dir).lines().filter(not_read_as_null)
    lines_df.select(sorted(lines_df.columns)).repartition(3).write.csv(
        str(tmp_path / "transaction_lines"),
        sep=";",
        header=True,
        ignoreTrailingWhiteSpace=False,
    )
    assert_same_rows(DataFolder(spark, str(tmp_path)).lines(), lines_df)


def test_reload_overwrites_previous_load(spark, tmp_path):
    output = str(tmp_path / "out")
    load_files(
        spark, write_sales_files(tmp_path / "1", [";;;1;;;;", "x"]), output, SALES_FILES
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        loaded = load_files(
            spark, write_sales_files(tmp_path / "2", [";;;2;;;;"]), output, SALES_FILES
        )
    assert_same_rows(loaded.lines().select("client_id", "status"), [(2, "accepted")])


def test_load_refuses_to_overwrite_unmanaged_files(spark, tmp_path):
    source = write_sales_files(tmp_path, [";;;1;;;;"])
    with pytest.raises(SetupError, match="a.csv"):
        load_files(spark, source, source, SALES_FILES)
    assert (tmp_path / "a.csv").exists()


def test_reading_loaded_table_excludes_quarantined_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    load_files(
        spark,
        write_sales_files(tmp_path / "in", [";;;1;;;;", "x"]),
        output,
        SALES_FILES,
    )
    assert_same_rows(read_transactions(spark, output).select("client_id"), [(1,)])


def test_strict_load_fails_only_on_malformed_order_date_and_preserves_table(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    write_sales_files(
        tmp_path / "transaction_export", [";;;1;;;;", ";yesterday;;2;;;;"]
    )
    initial_df = ingest.ingest_transaction_files(
        spark, str(tmp_path), strict=True, output=output
    )
    write_sales_files(tmp_path / "transaction_export", ["2025-13-01;;;3;;;;"])
    with pytest.raises(MalformedValueError, match="date_order in a.csv: '2025-13-01"):
        ingest.ingest_transaction_files(
            spark, str(tmp_path), strict=True, output=output
        )
    assert_same_rows(initial_df.select("client_id"), [(1,)])


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(SetupError, match="no input named score_feed"):
        DataFolder(spark, str(tmp_path)).score_feed()
    with pytest.raises(SetupError, match="no files at"):
        read_transactions(spark, str(tmp_path / "nowhere"))


def test_reads_glob_pattern_and_logs_rejected_lines(spark, tmp_path, caplog):
    write_sales_files(tmp_path, [";;;1;;;;", "x"])
    (tmp_path / "notes.txt").write_text("not\nsales")
    assert read_transactions(spark, f"{tmp_path}/*.csv").count() == 1
    assert "1 lines of" in caplog.text


def test_wrong_delimiter_fails_and_preserves_previous_output(spark, tmp_path):
    source = tmp_path / "transaction_lines"
    output = str(tmp_path / "out")
    write_sales_files(source, ["2024-01-01;;;1;5;;;", "2024-01-09;;;1;5;;;", "x"])
    curves = cadence.churn_threshold_study(
        spark, str(tmp_path), output=output
    ).collect()
    loaded = load_files(spark, str(source), f"{output}/lines", SALES_FILES)
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected_lines").select("line_text"), [("x",)]
    )

    (source / "a.csv").write_text((source / "a.csv").read_text().replace(";", ","))
    with pytest.raises(MalformedValueError, match="none of the 3 lines.*bad_header"):
        cadence.churn_threshold_study(spark, str(tmp_path), output=output)
    with pytest.raises(MalformedValueError, match="is kept"):
        load_files(spark, str(source), loaded.path, SALES_FILES)
    assert spark.read.parquet(f"{output}/cadence_curves").collect() == curves != []
    assert loaded.accepted().count() == 2


def test_text_is_loaded_once_per_data_folder(spark, tmp_path):
    write_sales_files(tmp_path / "transaction_lines", [";;;1;;;;"])
    data_folder = DataFolder(spark, str(tmp_path))
    assert data_folder.lines() is data_folder.lines()


def test_recovery_can_be_retried_after_interruption(spark, tmp_path):
    raw_lines = [
        "2024-03-16;;;1;1;;;",
        *["17/03/2024;;;2;2,5;;;"] * 2,
        "31/02/2024;;;3;3;;;",
    ]
    loaded = load_files(
        spark,
        write_sales_files(tmp_path / "in", raw_lines),
        f"{tmp_path}/out",
        SALES_FILES,
    )
    for marker in ("written-0", "applied-0"):
        with pytest.raises(Stopped), stop_before_file(marker):
            recover_quarantined_lines(loaded, ingest.BRANCH_EXPORTS)
    result_df = recover_quarantined_lines(loaded, ingest.BRANCH_EXPORTS).select(
        "line_text", "recovered"
    )
    assert_same_rows(result_df, zip(raw_lines[1:], [True, True, False]))
    assert_same_rows(
        read_transactions(spark, loaded.path).select("date_order", "sales_net"),
        [(day("2024-03-16"), 1), *[(day("2024-03-17"), Decimal("2.5"))] * 2],
    )
    assert_same_rows(loaded.quarantined().select("line_text"), [(raw_lines[3],)])


def test_conform_sales_maps_columns_and_casts_types(spark, tmp_path, as_on_a_cluster):
    schema = "ordered string, date_invoice timestamp, client_id int, sales_net double"
    after_midnight = datetime(2024, 3, 18, 0, 30, tzinfo=UTC)
    rows = [
        ("17.03.2024", after_midnight, 1, -1.00005),
        ("soon", None, 2, 1.0),
        (None, None, 3, 1e14),
    ]
    null_columns = dict.fromkeys(
        ["product_id", "quantity", "order_channel", "branch_id"], "NULL"
    )
    source_df = table(spark, schema, rows)
    mapping = {"date_order": "ordered", **null_columns}
    loaded = conform_sales(source_df, str(tmp_path), mapping, "dd.MM.yyyy")
    assert_same_rows(
        read_transactions(spark, str(tmp_path)).drop(*null_columns),
        [(day("2024-03-17"), day("2024-03-18"), 1, Decimal("-1.0001"))],
    )
    assert_same_rows(
        loaded.quarantined().select("bad_column"), [("date_order",), ("sales_net",)]
    )
    with pytest.raises(SchemaError, match="date_order is missing"):
        conform_sales(source_df, str(tmp_path), null_columns)


def test_parse_order_date_applies_format_and_raises_on_mismatch(spark):
    lines_df = table(spark, "date_order string", [("17/03/2024",), (None,)])
    assert_same_rows(
        parse_order_date(lines_df, "dd/MM/yyyy"), [(day("2024-03-17"),), (None,)]
    )
    with pytest.raises(
        SparkRuntimeException, match="unreadable order date: 17/03/2024"
    ):
        parse_order_date(lines_df).collect()


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    def parse_with_csv(text: str) -> list[str] | None:
        try:
            return next(csv.reader([text], delimiter=";", strict=True))
        except csv.Error:
            return None

    raw_lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a;"', repeat=length)
    ]
    lines_df = table(spark, "text string", [(text,) for text in raw_lines])
    split_df = lines_df.withColumn("fields", split_fields(F.col("text"), ";"))
    assert dict(split_df.collect()) == {
        text: parse_with_csv(text) for text in raw_lines
    }
