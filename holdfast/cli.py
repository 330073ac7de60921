"""CLI with one subcommand per job. Cluster settings come from ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from holdfast import config, schemas
from holdfast.errors import HoldfastError, SetupError
from holdfast.jobs.backfill import backfill_features
from holdfast.jobs.backtest import run_backtest
from holdfast.jobs.campaign import CampaignTerms, plan_for_today, replan, run_campaign
from holdfast.jobs.promotion import ModelStore, load_model, promote_challengers
from holdfast.jobs.rating_table import CurrentRatings
from holdfast.jobs.rollup import PERIODS, DailyRollupTable
from holdfast.jobs.scoring import (
    explain_stored_model,
    refit_and_score,
    score_with_stored_model,
)
from holdfast.jobs.studies import profile_transactions, analyze_churn_threshold
from holdfast.jobs.training_sets import build_train_test_sets_from_files
from holdfast.models.backtest import backtest
from holdfast.models.classifier import FIT_PARTITIONS_SETTING, boosted_trees
from holdfast.models.explanations import top_risk_reasons
from holdfast.operators.lines import discover_channels
from holdfast.operators.sets import summarize_splits
from holdfast.plans.catalog import named_queries
from holdfast.session import build_session
from holdfast.sources.conforming import conform_sales
from holdfast.sources.delimited import (
    RATING_FILES,
    SALES_FILES,
    FileFormat,
    LoadedFiles,
    load_files,
)
from holdfast.sources.inputs import read_relationships, read_table, read_transactions
from holdfast.sources.recovery import recover_quarantined_lines
from holdfast.sources.results import ResultsFolder
from holdfast.streaming.base import MAX_BATCH_BYTES
from holdfast.streaming.churn_alerts import ChurnAlertStream
from holdfast.streaming.client_state import ClientStateStream
from holdfast.streaming.file_ingest import FileIngestStream
from holdfast.streaming.risk_alerts import RiskAlertStream
from holdfast.streaming.window_features import WindowFeatureStream

# A command's return value: the DataFrames to print, keyed by title.
Report = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Report]

_STREAM_CLASSES = {
    "files": FileIngestStream,
    "client-state": ClientStateStream,
    "window-features": WindowFeatureStream,
    "churn-alerts": ChurnAlertStream,
    "risk-alerts": RiskAlertStream,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator or name not in schemas.SALES_LINES.names:
        raise argparse.ArgumentTypeError(
            f"expected a column of sales lines and '=', not {text!r}"
        )
    return name, value


def _parse_tier_rule(text: str) -> config.TierRule:
    try:
        rating, side, limit, cost, name = text.split(":", 4)
        return config.TierRule(rating, side, float(limit), int(cost), name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r} is no tier: {error}") from error


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not above 0 and at most 1")
    return float(text)


_OPTIONS = {
    "--lines": {"required": True, "help": "sales lines: Parquet, or ;-separated files"},
    "--ratings": {"help": "client ratings: Parquet, or ,-separated files"},
    "--edits": {"required": True, "help": "Parquet table of rating edits"},
    "--input": {
        "required": True,
        "help": "folder of delimited files, or an archive of them",
    },
    "--inbox": {"required": True, "help": "folder in which deliveries land"},
    "--data": {"required": True, "help": "folder that holds the input tables by name"},
    "--output": {"required": True, "help": "folder for the results"},
    "--save-to": {"help": "folder in which to store the whole result"},
    "--format": {"default": "parquet", "choices": ("parquet", "orc", "csv", "json")},
    "--strict": {"action": "store_true", "help": "stop at an unreadable order date"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "ignore lines ordered from this day on",
    },
    "--redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "cutoffs to redo",
    },
    "--horizon": {
        "type": int,
        "default": config.HORIZON_DAYS,
        "help": "silent days until churn",
    },
    "--folds": {"type": int, "default": config.FOLDS},
    "--budget": {"type": int, "default": config.BUDGET},
    "--today": {
        "action": "store_true",
        "help": "plan for today's clients, not the held-out ones",
    },
    "--channels": {
        "nargs": "*",
        "default": config.CHANNELS,
        "help": "order channels that get a feature; with no names, all that the lines use",
    },
    "--max-channels": {
        "type": int,
        "default": config.MAX_CHANNELS,
        "help": "fail if the lines use more channels than this",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "Spark datetime pattern of dates held as text, such as dd/MM/yyyy",
    },
    "--decimal-mark": {
        "default": ".",
        "help": "what files may have in place of the point",
    },
    "--column": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=SOURCE",
        "help": "where the input has a column of the sales lines, such as client_id=account",
    },
    "--tier": {
        "type": _parse_tier_rule,
        "action": "append",
        "metavar": "RATING:below|from:LIMIT:COST:NAME",
        "help": "a sales tier; those given replace the standard ones",
    },
    "--gain-factor": {
        "type": _parse_fraction,
        "default": config.GAIN_FACTOR,
        "help": "share of the revenue at risk that a contact saves",
    },
    "--model-accuracy": {
        "type": _parse_fraction,
        "default": config.MODEL_ACCURACY,
        "help": "what contact costs are divided by",
    },
    "--score-threshold": {
        "type": float,
        "default": config.SCORE_THRESHOLD,
        "help": "churn probability above which a client is at risk",
    },
    "--campaign": {"required": True, "help": "results folder of an earlier campaign"},
    "--table": {
        "required": True,
        "help": "Parquet table with other column names or types",
    },
    "--reasons": {"type": int, "default": 3, "help": "reasons given per client"},
    "--baseline": {
        "action": "store_true",
        "help": "also judge a ranking by sales alone",
    },
    "--period": {
        "default": "day",
        "choices": PERIODS,
        "help": "partitions of a new rollup",
    },
    "--max-batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "input per batch",
    },
    "--fit-partitions": {"type": int, "help": "tasks per fit; by default one per core"},
    "--no-early-stop": {
        "action": "store_true",
        "help": "fit all the trees, useful or not",
    },
    "--trees": {"type": int, "default": config.TREES, "help": "most boosted trees"},
    "--max-depth": {
        "type": int,
        "default": config.MAX_DEPTH,
        "help": "depth of each tree",
    },
    "--model": {"help": "use this stored model, or the one in service in this store"},
    "--batch": {
        "required": True,
        "help": "name of the delivery; each is merged only once",
    },
    "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
    "stream": {"choices": list(_STREAM_CLASSES)},
    "name": {
        "metavar": "NAME",
        "choices": list(named_queries()),
        "help": "see 'queries'",
    },
}

_FORMAT_OPTIONS = "--date-format --decimal-mark --column"
_SALES_OPTIONS = f"--lines --output {_FORMAT_OPTIONS}"
_FEATURE_OPTIONS = "--horizon --channels --max-channels"
_ESTIMATOR_OPTIONS = (
    f"{_FEATURE_OPTIONS} --trees --max-depth --no-early-stop --fit-partitions"
)
_CAMPAIGN_OPTIONS = "--budget --tier --gain-factor --model-accuracy --score-threshold"

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options.split())
        return handler

    return register


@_register_command("load-sales", f"--input --output --strict {_FORMAT_OPTIONS}")
def _load_sales(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Load sales files into a typed table and quarantine malformed rows."""
    table_path = ResultsFolder(args.output).locate("lines")
    strict_column = "date_order" if args.strict else None
    loaded = load_files(
        spark, args.input, table_path, _build_sales_format(args), strict_column
    )
    return {"lines": loaded.lines().groupBy("status", "reason").count()}


@_register_command("recover-sales", f"--output {_FORMAT_OPTIONS}")
def _recover_sales(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Reprocess rows quarantined by a previous load-sales run, accepting additional formats."""
    loaded = LoadedFiles(spark, ResultsFolder(args.output).locate("lines"), SALES_FILES)
    return {
        "lines": recover_quarantined_lines(loaded, _build_sales_format(args))
        .groupBy("recovered")
        .count()
    }


@_register_command("conform-sales", "--table --output --column --date-format")
def _conform_sales(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Conform a Parquet table to the sales line schema; --column accepts any SQL expression."""
    if len(args.date_format) > 1:
        raise SetupError("a table takes one --date-format only")
    df = spark.read.parquet(args.table)
    table_path = ResultsFolder(args.output).locate("lines")
    date_format = next(iter(args.date_format), None)
    loaded = conform_sales(df, table_path, dict(args.column), date_format, args.table)
    return {"lines": loaded.lines().groupBy("status", "bad_column").count()}


@_register_command("load-ratings", "--input --output")
def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Load rating files into a typed table and quarantine malformed rows."""
    table_path = ResultsFolder(args.output).locate("ratings")
    loaded = load_files(spark, args.input, table_path, RATING_FILES)
    return {"lines": loaded.lines().groupBy("status", "reason").count()}


@_register_command("profile", f"{_SALES_OPTIONS} --format")
def _profile_sales(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Profile the sales lines."""
    return profile_transactions(_lines(spark, args), _build_results_folder(args))


@_register_command("threshold-study", f"{_SALES_OPTIONS} --format --horizon")
def _run_threshold_analysis(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Show how many clients and how much revenue a churn threshold covers."""
    return analyze_churn_threshold(
        _lines(spark, args), _build_results_folder(args), args.horizon
    )


@_register_command(
    "training-sets", f"--input --output --as-of {_FORMAT_OPTIONS} {_FEATURE_OPTIONS}"
)
def _build_training_sets(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Build and save train and test sets from raw sales files."""
    splits = build_train_test_sets_from_files(
        spark,
        args.input,
        ResultsFolder(args.output),
        args.as_of,
        args.horizon,
        args.channels or None,
        args.max_channels,
        _build_sales_format(args),
    )
    return {"sets": summarize_splits(splits)}


@_register_command("backfill", f"{_SALES_OPTIONS} {_FEATURE_OPTIONS} --redo")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Backfill features for each first-of-month cutoff missing from the table."""
    lines, channels = _load_lines_and_channels(spark, args)
    table_path = ResultsFolder(args.output).locate("features")
    features = backfill_features(lines, table_path, args.horizon, channels, args.redo)
    return {"clients per cutoff": features.groupBy("cutoff").count().orderBy("cutoff")}


@_register_command(
    "backtest",
    f"{_SALES_OPTIONS} --format --folds {_ESTIMATOR_OPTIONS} --score-threshold --baseline",
)
def _backtest(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train and evaluate the classifier on rolling time folds."""
    lines, channels = _load_lines_and_channels(spark, args)
    estimators = {"boosted_trees": _build_estimator(spark, args)}
    eval_options = {"threshold": args.score_threshold, "baseline": args.baseline}
    run = run_backtest(
        lines,
        _build_results_folder(args),
        args.folds,
        args.horizon,
        estimators,
        channels,
        **eval_options,
    )
    return {name: run.tables[name] for name in ("folds", "summary")}


@_register_command(
    "campaign",
    f"{_SALES_OPTIONS} --ratings --format --today {_CAMPAIGN_OPTIONS} {_ESTIMATOR_OPTIONS}",
)
def _plan_campaign(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Select the clients to contact within a budget."""
    ratings = _ratings(spark, args)
    lines, channels = _load_lines_and_channels(spark, args)
    terms = replace(_build_campaign_terms(args), horizon=args.horizon)
    estimator = _build_estimator(spark, args)
    plan_fn = plan_for_today if args.today else run_campaign
    tables = plan_fn(
        lines, ratings, _build_results_folder(args), terms, estimator, channels
    )
    report_names = ("confusion", "tier_mix", "value_at_budget", "optimal_budget")
    return {name: tables[name] for name in report_names if name in tables}


@_register_command("replan", f"--campaign --output --format {_CAMPAIGN_OPTIONS}")
def _replan_campaign(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Replan a saved campaign with new parameters and list the clients to add or drop."""
    tables = replan(
        spark,
        ResultsFolder(args.campaign, args.format),
        _build_results_folder(args),
        _build_campaign_terms(args),
    )
    change_counts = tables["plan_changes"].groupBy("plan_change").count()
    return {"plan_changes": change_counts, "value_at_budget": tables["value_at_budget"]}


@_register_command("explain-campaign", "--campaign --format --reasons")
def _explain_campaign(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Add the model's top risk reasons for each contact to a saved campaign."""
    campaign = ResultsFolder(args.campaign, args.format)
    scored_contacts = campaign.read(spark, "scored_clients").join(
        campaign.read(spark, "contact_list"), "client_id", "left_semi"
    )
    model = load_model(spark, campaign.locate("model"))
    reasons = top_risk_reasons(model, scored_contacts, args.reasons, threshold=0)
    return {"reasons": campaign.write("reasons", reasons)}


@_register_command(
    "explain", f"{_SALES_OPTIONS} --format --model --reasons --score-threshold"
)
def _explain_scores(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Explain a saved model's scores for clients currently at risk."""
    if not args.model:
        raise SetupError("this command needs --model")
    lines = _lines(spark, args)
    reasons = explain_stored_model(
        lines, args.model, args.reasons, args.score_threshold
    )
    return {"reasons": _build_results_folder(args).write("reasons", reasons)}


@_register_command("promote", f"{_SALES_OPTIONS} {_ESTIMATOR_OPTIONS}")
def _promote_model(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train a challenger model and promote it if it beats the champion on the latest labels."""
    lines, channels = _load_lines_and_channels(spark, args)
    trials = backtest(
        lines, 1, args.horizon, {"candidate": _build_estimator(spark, args)}, channels
    )
    store = ModelStore(spark, ResultsFolder(args.output).locate("models"))
    return {"decision": promote_challengers(trials, store)}


@_register_command(
    "score", f"{_SALES_OPTIONS} --model {_ESTIMATOR_OPTIONS} --score-threshold"
)
def _score_clients(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Score currently active clients and publish the scores."""
    lines, channels = _load_lines_and_channels(spark, args)
    results = ResultsFolder(args.output)
    threshold = args.score_threshold
    if args.model:
        scores = score_with_stored_model(lines, args.model, results, threshold)
    else:
        estimator = _build_estimator(spark, args)
        scores = refit_and_score(
            lines, results, args.horizon, estimator, channels, threshold
        )
    return {"clients": scores.groupBy("score_date", "at_risk").count()}


@_register_command("merge-rollup", "--lines --output --batch --period")
def _merge_rollup(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Merge a Parquet batch of sales lines into the daily per-client rollup table."""
    rollup = DailyRollupTable(
        spark, ResultsFolder(args.output).locate("daily_rollup"), args.period
    )
    if not rollup.merge(
        read_table(spark, args.lines, schemas.DELIVERED_LINES), args.batch
    ):
        print(f"batch {args.batch} was merged before; nothing changed")
    return {}


@_register_command("apply-edits", "--edits --output --ratings")
def _apply_rating_edits(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Apply edits to the current ratings table; --ratings provides the initial snapshot."""
    current_ratings = CurrentRatings(
        spark, ResultsFolder(args.output).locate("current_ratings")
    )
    if args.ratings:
        current_ratings.start_from(_ratings(spark, args))
    current_ratings.apply(read_table(spark, args.edits, schemas.RATING_EDITS))
    return {}


@_register_command(
    "stream", "stream --inbox --output --every --ratings --max-batch-bytes"
)
def _run_stream(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Process the available files in a landing directory, or keep polling for new ones."""
    static_inputs = [_ratings(spark, args)] if args.stream == "risk-alerts" else []
    job = _STREAM_CLASSES[args.stream](spark, args.inbox, args.output, *static_inputs)
    job.max_batch_bytes = args.max_batch_bytes
    job.start(args.every).awaitTermination()
    return {args.stream: job.result()}


@_register_command("query", "name --data --save-to --format")
def _run_query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a named query with its default parameters."""
    df = named_queries()[args.name](spark, args.data)
    if args.save_to:
        df = ResultsFolder(args.save_to, args.format).write(args.name, df)
    return {args.name: df}


def _build_results_folder(args: argparse.Namespace) -> ResultsFolder:
    return ResultsFolder(args.output, args.format)


def _build_campaign_terms(args: argparse.Namespace) -> CampaignTerms:
    return CampaignTerms(
        budget=args.budget,
        rules=args.tier or config.TIER_RULES,
        gain_factor=args.gain_factor,
        model_accuracy=args.model_accuracy,
        score_threshold=args.score_threshold,
    )


def _build_estimator(spark: SparkSession, args: argparse.Namespace) -> Estimator:
    if args.fit_partitions:
        spark.conf.set(FIT_PARTITIONS_SETTING, args.fit_partitions)
    return boosted_trees(args.trees, args.max_depth, stop_early=not args.no_early_stop)


def _build_sales_format(args: argparse.Namespace) -> FileFormat:
    return replace(
        SALES_FILES,
        date_formats=args.date_format,
        decimal_mark=args.decimal_mark,
        other_names={source: name for name, source in args.column},
    )


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_transactions(spark, args.lines, args.output, _build_sales_format(args))


def _load_lines_and_channels(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Sequence[str]]:
    lines = _lines(spark, args)
    return lines, args.channels or discover_channels(lines, args.max_channels)


def _ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.ratings:
        raise SetupError("this command needs --ratings")
    return read_relationships(spark, args.ratings, args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn and retention jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of each report table and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        report = args.run(build_session(f"holdfast {args.command}"), args)
    except HoldfastError as error:
        print(f"holdfast {args.command}: {error}", file=sys.stderr)
        return 1
    for title, df in report.items():
        print(title)
        df.show(truncate=40)
    return 0
