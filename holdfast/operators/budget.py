"""Allocate a sales budget to the contacts with the highest return per unit cost."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import BUDGET, GAIN_FACTOR, MODEL_ACCURACY
from holdfast.functions.constants import typed_literal
from holdfast.functions.numbers import null_to_zero
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import in_order
from holdfast.operators.reshape import aggregate_to_rows
from holdfast.operators.tiers import compute_expected_values
from holdfast.workspace import materialize


def budget_curve(targets_df: DataFrame, budget: int | None = None) -> DataFrame:
    """Rank the output of ``compute_expected_values`` by return per cost and add running totals.

    Adds a 1-based ``priority``, ``cost_sum``, ``expected_value_sum`` and ``return_per_cost_sum``.
    If ``budget`` is given, only the :func:`contact_list` rows are accumulated and returned.
    """
    ranked = in_order(
        targets_df, [F.desc("return_per_cost"), "client_id", "client_rank"]
    )
    if budget is not None:
        ranked = ranked.until(F.col("cost_intervention"), budget)
    curve_df = ranked.running_totals(
        priority=F.lit(1),
        cost_sum=F.col("cost_intervention"),
        expected_value_sum=F.col("expected_value"),
        return_per_cost_sum=F.col("return_per_cost"),
    )
    curve_df = curve_df.selectExpr(
        "priority",
        *targets_df.columns,
        "cost_sum",
        "expected_value_sum",
        "return_per_cost_sum"
    )
    return curve_df if budget is None else contact_list(curve_df, budget)


def select_profitable_contacts(targets_df: DataFrame) -> DataFrame:
    """Keep each client's highest-value ``compute_expected_values`` row, if its value is positive."""
    best_row = F.min_by(
        F.struct("*"), F.expr("struct(-expected_value, client_rank, quali_relation)")
    )
    profitable_df = targets_df.filter("expected_value > 0")
    return (
        profitable_df.groupBy("client_id").agg(best_row.alias("best")).select("best.*")
    )


def is_within_budget(budget: int = BUDGET) -> Column:
    """Check that cumulative spend, including the current row, is strictly below the budget."""
    return F.col("cost_sum") < budget


def contact_list(curve_df: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Return the top-priority rows within the budget, regardless of score or expected value."""
    return curve_df.filter(is_within_budget(budget))


def tier_mix(contacts_df: DataFrame) -> DataFrame:
    """Aggregate contact count, spend and expected value by tier."""
    return contacts_df.groupBy("client_rank").agg(
        F.expr("count(*) AS contacts"),
        F.expr("sum(cost_intervention) AS spend"),
        F.expr("sum(expected_value) AS expected_value"),
    )


def value_at_budgets(curve_df: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Return the cumulative contact count, spend and expected value within each budget."""

    def aggregate_for_budget(budget: int) -> Column:
        spend = F.when(is_within_budget(budget), F.col("cost_sum"))
        return F.struct(
            F.lit(budget).cast("bigint").alias("budget"),
            F.count(spend).alias("contacts"),
            null_to_zero(F.max(spend)).alias("spend"),
            F.max_by("expected_value_sum", spend).alias("expected_value_sum"),
        )

    return aggregate_to_rows(curve_df, map(aggregate_for_budget, budgets))


def optimal_budget(curve_df: DataFrame) -> DataFrame:
    """Return the row with the highest cumulative expected value, including ties."""
    totals_df = materialize(
        curve_df.selectExpr(
            "priority AS contacts",
            "cost_sum AS spend",
            "expected_value_sum AS peak_value",
        )
    )
    return totals_df.filter(
        F.col("peak_value") == totals_df.agg(F.max("peak_value")).scalar()
    )


def analyze_sensitivity(
    curve_df: DataFrame,
    gain_factors: Sequence[float],
    model_accuracies: Sequence[float],
    budget: int = BUDGET,
) -> DataFrame:
    """Recompute expected values for each combination of gain factor and model accuracy.

    Neither assumption affects the ranking. ``value_at_budget`` and ``losing_contacts`` describe the
    contact list. The ``paying_*`` columns describe all contacts with positive expected value, which
    are the ones the optimal budget would cover.
    """
    scenarios = typed_literal(
        [
            {"gain_factor": gain, "model_accuracy": accuracy}
            for gain, accuracy in product(set(gain_factors), set(model_accuracies))
        ],
        "array<struct<gain_factor double, model_accuracy double>>",
    )
    scenarios_df = curve_df.withColumn("contacted", is_within_budget(budget)).select(
        "*", F.inline(scenarios)
    )
    return (
        compute_expected_values(
            scenarios_df, F.col("gain_factor"), F.col("model_accuracy")
        )
        .groupBy("gain_factor", "model_accuracy")
        .agg(
            F.expr("sum(IF(contacted, expected_value, 0)) AS value_at_budget"),
            F.expr("count_if(contacted AND expected_value < 0) AS losing_contacts"),
            F.expr("count_if(expected_value > 0) AS paying_contacts"),
            F.expr("sum(IF(expected_value > 0, cost_intervention, 0)) AS paying_spend"),
            F.expr("sum(greatest(expected_value, 0)) AS paying_value"),
        )
    )


def branch_lists(contacts_df: DataFrame, primary_branches_df: DataFrame) -> DataFrame:
    """Add each contact's primary ``branch_id``, and its priority and running cost in that branch."""
    joined_df = lookup_join(
        contacts_df, materialize(primary_branches_df), ["client_id"]
    )
    return (
        in_order(joined_df, ["priority"], ["branch_id"])
        .running_totals(
            branch_priority=F.lit(1), branch_cost_sum=F.col("cost_intervention")
        )
        .selectExpr(
            *contacts_df.columns, "branch_id", "branch_priority", "branch_cost_sum"
        )
    )


def evaluate_realized_value(
    curve_df: DataFrame,
    outcomes_df: DataFrame,
    budget: int = BUDGET,
    gain_factor: float = GAIN_FACTOR,
    model_accuracy: float = MODEL_ACCURACY,
) -> DataFrame:
    """Recompute the value of selected and skipped contacts using actual ``churn`` as the score."""
    labelled_df = lookup_join(
        curve_df, materialize(outcomes_df.select("client_id", "churn")), ["client_id"]
    )
    actuals_df = labelled_df.withColumns(
        {"planned_value": F.col("expected_value"), "preds": F.expr("double(churn)")}
    )
    return (
        compute_expected_values(actuals_df, gain_factor, model_accuracy)
        .groupBy("client_rank", is_within_budget(budget).alias("contacted"))
        .agg(
            F.expr("count(*) AS client_count"),
            F.expr("count_if(churn) AS churned"),
            F.sum("planned_value").alias("expected_value"),
            F.sum("expected_value").alias("hindsight_value"),
        )
    )
