"""Assign clients to sales tiers and compute the cost and expected value of contacting them."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import (
    GAIN_FACTOR,
    MODEL_ACCURACY,
    SCORE_THRESHOLD,
    TIER_QUANTILE,
    TIER_RULES,
    TierRule,
)
from holdfast.functions.constants import typed_literal
from holdfast.operators.metrics import flag_at_risk
from holdfast.operators.ordering import exact_quantile, rank_distinct_values
from holdfast.operators.ratings import join_ratings

_TIER_SCHEMA = "struct<name string, cost int, `limit` double>"


def build_risk_value_table(
    valuations: DataFrame,
    scores: DataFrame,
    ratings: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Join score, potential revenue and rating for clients with both a valuation and a score."""
    clients = valuations.select("client_id", "potential_revenue").join(
        scores.select("client_id", "preds"), "client_id"
    )
    rated_clients = join_ratings(clients, ratings)
    return flag_at_risk(
        rated_clients.selectExpr(
            "client_id", "quali_relation", "preds", "potential_revenue"
        ),
        threshold,
    )


def revenue_quantiles(clients: DataFrame, quantile: float = TIER_QUANTILE) -> DataFrame:
    """Compute the exact ``revenue_quantile`` of potential revenue for each rating."""
    value_counts = (
        clients.filter("quali_relation IS NOT NULL")
        .groupBy("quali_relation", F.col("potential_revenue").alias("value"))
        .agg(F.count("potential_revenue").alias("copies"))
    )
    return (
        rank_distinct_values(value_counts, ["quali_relation"])
        .groupBy("quali_relation")
        .agg(
            F.sum("copies").alias("value_count"),
            exact_quantile(quantile).alias("revenue_quantile"),
        )
    )


def matching_tier(rules: Sequence[TierRule]) -> Column:
    """Return the first matching rule as a struct of ``name``, ``cost`` and ``limit``, or null."""
    rating = F.col("quali_relation")
    revenue = F.col("potential_revenue")
    tier = F.lit(None).cast(_TIER_SCHEMA)
    for rule in reversed(rules):
        revenue_matches = (
            revenue < rule.limit if rule.side == "below" else revenue >= rule.limit
        )
        rule_matches = (rating == rule.rating) & revenue_matches
        tier = F.when(
            rule_matches, typed_literal(asdict(rule), _TIER_SCHEMA)
        ).otherwise(tier)
    return tier


def assign_tiers(
    clients: DataFrame, rules: Sequence[TierRule] = TIER_RULES
) -> DataFrame:
    """Add the tier's cost (``cost_intervention``) and name (``client_rank``) to each client.

    If no rule matches, the cost is null and the name is an empty string.
    """
    tier = matching_tier(rules)
    return clients.withColumns(
        {
            "cost_intervention": tier["cost"],
            "client_rank": F.coalesce(tier["name"], F.lit("")),
        }
    )


def filter_targetable_clients(tiered_clients: DataFrame) -> DataFrame:
    """Keep clients that have a tier and are therefore eligible for contact."""
    return tiered_clients.filter("cost_intervention IS NOT NULL")


def compute_expected_values(
    tiered_clients: DataFrame,
    gain_factor: float | Column = GAIN_FACTOR,
    model_accuracy: float | Column = MODEL_ACCURACY,
) -> DataFrame:
    """Compute the expected gain from contacting each targetable client, before and after cost.

    The cost is divided by the model's accuracy to account for contacting false positives.
    """
    cost = F.col("cost_intervention")
    gain = F.lit(gain_factor) * F.col("preds") * F.col("potential_revenue")
    net_value = gain - cost / model_accuracy
    return filter_targetable_clients(tiered_clients).withColumns(
        {
            "expected_gain": gain,
            "expected_value": net_value,
            "return_per_cost": net_value / cost,
        }
    )


def rules_at_quantile(
    clients: DataFrame,
    rules: Sequence[TierRule] = TIER_RULES,
    quantile: float = TIER_QUANTILE,
) -> list[TierRule]:
    """Return the rules with each limit set to its rating's potential revenue quantile.

    Rules for ratings with no valued clients are dropped.
    """
    eligible_clients = clients.filter(
        F.col("quali_relation").isin([rule.rating for rule in rules])
    )
    limits = {
        row.quali_relation: row.revenue_quantile
        for row in revenue_quantiles(eligible_clients, quantile)
        .filter("value_count > 0")
        .collect()
    }
    return [
        replace(rule, limit=limits[rule.rating])
        for rule in rules
        if rule.rating in limits
    ]


def compare_tiers(
    clients: DataFrame,
    new_rules: Sequence[TierRule],
    old_rules: Sequence[TierRule] = TIER_RULES,
) -> DataFrame:
    """Report each tier's size, cost and number of newly assigned clients under ``new_rules``."""
    return (
        clients.select(
            matching_tier(new_rules).alias("new"), matching_tier(old_rules).alias("old")
        )
        .filter("new IS NOT NULL")
        .groupBy(F.col("new.name").alias("client_rank"))
        .agg(
            F.expr("max(new.`limit`) AS revenue_limit"),
            F.expr("count(*) AS client_count"),
            F.expr("sum(new.cost) AS total_cost"),
            F.expr("count_if(new.name IS DISTINCT FROM old.name) AS moved_in"),
        )
    )
