"""Exploratory jobs that precede modelling: data profiling and churn threshold analysis."""

from pyspark.sql import DataFrame

from holdfast.config import HORIZON_DAYS
from holdfast.operators import cadence, profiling
from holdfast.sources.results import ResultsFolder
from holdfast.workspace import materialize


def profile_transactions(
    lines: DataFrame, results: ResultsFolder
) -> dict[str, DataFrame]:
    """Write a data profile of the sales lines and return its tables by name."""
    spark = lines.sparkSession
    numeric_cols = profiling.numeric_columns(lines)
    value_counts = profiling.checkpoint_column_value_counts(
        lines, [*numeric_cols, "order_channel"]
    )
    numeric_counts = {name: value_counts[name] for name in numeric_cols}
    entity_counts = {name: numeric_counts[name] for name in profiling.ENTITY_COLUMNS}
    return results.write_all(
        spark,
        {
            "column_profile": lambda: profiling.column_profile(lines, entity_counts),
            "earliest_lines": lambda: profiling.earliest_rows(lines),
            "numeric_summary": lambda: profiling.numeric_summary(numeric_counts),
            "return_line_share": lambda: profiling.return_line_share(
                lines, numeric_counts["sales_net"]
            ),
            "channel_counts": lambda: value_counts["order_channel"],
            "top_entities": lambda: profiling.top_entities(entity_counts),
        },
    )


def analyze_churn_threshold(
    lines: DataFrame, results: ResultsFolder, threshold: int = HORIZON_DAYS
) -> dict[str, DataFrame]:
    """Write the churn threshold analysis and return its tables by name.

    The tables cover client and revenue curves by purchase cadence, the mean purchase gap and share
    of one-time buyers, and the clients and revenue beyond the threshold.
    """
    cadence_df = materialize(cadence.client_cadence(lines))
    return results.write_all(
        lines.sparkSession,
        {
            "cadence_curves": lambda: cadence.cadence_curves(cadence_df),
            "gap_summary": lambda: cadence.gap_summary(cadence_df),
            "threshold_impact": lambda: cadence.threshold_impact(
                cadence_df, [threshold]
            ),
        },
    )
