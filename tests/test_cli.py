"""End-to-end tests for each CLI command, from argument parsing to written output."""

import shlex

import pytest

from holdfast.cli import main
from holdfast.functions.lines import channel_column
from holdfast.plans.catalog import named_queries
from tests.builders import write_text_files
from tests.odd_tables import CHANNELS, make_edge_case_tables

SMALL_MODEL_ARGS = "--trees 2 --max-depth 2"


@pytest.fixture(scope="module")
def paths(odd_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    tables = make_edge_case_tables()
    ratings = [
        ("r.csv", 1, "client_id,quali_relation"),
        ("r.csv", 2, "7,Agreeable client"),
    ]
    return {
        "data": odd_dir,
        "lines": f"{odd_dir}/transaction_lines.parquet",
        "edits": f"{odd_dir}/relation_updates.parquet",
        "sales_files": write_text_files(
            input_dir / "sales", tables["transaction_export"]
        ),
        "rating_files": write_text_files(input_dir / "ratings", ratings),
    }


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        ("load-sales --input {sales_files}", "lines"),
        ("load-ratings --input {rating_files}", "ratings"),
        ("profile --lines {sales_files}", "numeric_summary"),
        ("threshold-study --lines {sales_files} --horizon 30", "threshold_impact"),
        (
            "training-sets --input {sales_files} --as-of 2025-07-01 --channels web Web",
            "sets",
        ),
        ("backfill --lines {lines} --redo 2025-01-01", "features"),
        (
            "backtest --lines {sales_files} --folds 2 --horizon 45 " + SMALL_MODEL_ARGS,
            "roc",
        ),
        (
            "campaign --lines {sales_files} --ratings {rating_files} "
            + SMALL_MODEL_ARGS,
            "contact_list",
        ),
        (
            "campaign --today --lines {lines} --ratings {rating_files} "
            + SMALL_MODEL_ARGS,
            "tier_mix",
        ),
        ("score --lines {lines} " + SMALL_MODEL_ARGS, "scores"),
        (
            "promote --lines {lines} " + SMALL_MODEL_ARGS,
            "models/model-1/pipeline/stages/1_*/data",
        ),
        ("conform-sales --table {lines} --column date_order=load_date", "lines"),
        ("merge-rollup --lines {lines} --batch first --period month", "daily_rollup"),
        ("apply-edits --edits {edits} --ratings {rating_files}", "current_ratings"),
        ("stream files --inbox {sales_files}", "lines"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output_table(spark, paths, tmp_path, command, stored):
    assert main([*command.format(**paths).split(), "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / stored)).count() > 0


@pytest.mark.parametrize(
    ("command", "stored", "channels"),
    [
        ("backfill --lines {lines}", "features", {*CHANNELS} - {None}),
        # Delimited files load an empty channel as null; one edge-case line adds an extra channel.
        (
            "training-sets --input {sales_files}",
            "sets",
            {*CHANNELS, 'a;"b"'} - {None, ""},
        ),
    ],
)
def test_channels_are_inferred_from_input(
    spark, paths, tmp_path, command, stored, channels
):
    assert (
        main(
            [*command.format(**paths).split(), "--channels", "--output", str(tmp_path)]
        )
        == 0
    )
    columns = spark.read.parquet(str(tmp_path / stored)).columns
    channel_cols = {name for name in columns if name.startswith("channel_")}
    assert channel_cols == set(map(channel_column, channels))


def test_recover_sales_reprocesses_quarantine_with_alternate_formats(
    spark, paths, tmp_path
):
    assert (
        main(f"load-sales --input {paths['sales_files']} --output {tmp_path}".split())
        == 0
    )
    format_args = "--date-format dd/MM/yyyy --decimal-mark , --column client_id=account"
    assert main(f"recover-sales --output {tmp_path} {format_args}".split()) == 0
    lines_df = spark.read.parquet(f"{tmp_path}/lines").filter(
        "file_name = 'branch.csv'"
    )
    assert dict(lines_df.groupBy("status").count().collect()) == {
        "recovered": 2,
        "quarantined": 5,
    }


def test_campaign_applies_options_and_supports_replan_and_explain(
    spark, paths, tmp_path
):
    input_args = (
        f"--lines {paths['lines']} --ratings {paths['data']}/client_relations.parquet"
    )
    campaign_dir = tmp_path / "first"
    replan_dir = tmp_path / "second"
    commands = [
        f"campaign {input_args} --output {campaign_dir} {SMALL_MODEL_ARGS} --tier 'Agreeable client:from:0:7:All'",
        f"replan --campaign {campaign_dir} --output {replan_dir} --tier 'Difficult client:from:0:9:Hard' "
        "--gain-factor 0.25 --model-accuracy 0.9 --budget 28",
        f"explain-campaign --campaign {campaign_dir}",
        f"explain --lines {paths['lines']} --model {campaign_dir}/model --output {replan_dir}",
    ]
    assert [main(shlex.split(command)) for command in commands] == [0] * 4
    original, replanned = (
        spark.read.parquet(f"{path}/contact_list").collect()
        for path in (campaign_dir, replan_dir)
    )
    assert {(row.client_rank, row.cost_intervention) for row in original} == {
        ("All", 7)
    }
    expected_values = [
        0.25 * row.preds * row.potential_revenue - 10 for row in replanned
    ]
    assert len(replanned) == 3 and [
        row.expected_value for row in replanned
    ] == pytest.approx(expected_values)
    reasons = spark.read.parquet(f"{campaign_dir}/reasons").collect()
    assert {row.client_id for row in reasons} == {row.client_id for row in original}


def test_stream_fails_when_inbox_is_missing(spark, tmp_path, capsys):
    assert (
        main(
            f"stream client-state --inbox {tmp_path}/absent --output {tmp_path}".split()
        )
        == 1
    )
    assert "does not exist" in capsys.readouterr().err


def test_named_query_prints_and_saves_results(spark, paths, tmp_path, capsys):
    arguments = (
        f"query split_dates --data {paths['data']} --save-to {tmp_path} --format csv"
    )
    assert main(arguments.split()) == 0
    assert "2025-10-31" in capsys.readouterr().out
    assert "2025-10-31" in next((tmp_path / "split_dates").glob("*.csv")).read_text()


def test_lists_all_named_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        row.split(": ", 1) for row in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries()) and all(descriptions.values())


def test_input_error_prints_message_and_returns_nonzero_exit_code(
    spark, paths, tmp_path, capsys
):
    assert (
        main(
            f"backtest --lines {paths['lines']} --output {tmp_path} --folds 40".split()
        )
        == 1
    )
    assert "history runs out at fold" in capsys.readouterr().err
