"""Queries that estimate client value and select clients for the sales team to contact.

``retention_campaign``, ``replan_stored_campaign`` and ``current_contact_plan`` train their own
model. The others read each client's score from the score feed, as of the latest test cutoff.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS, TIER_QUANTILE, TIER_RULES
from holdfast.jobs.campaign import (
    DEFAULT_TERMS,
    CampaignTerms,
    plan_for_today,
    replan,
    run_campaign,
)
from holdfast.operators import budget, metrics, tiers
from holdfast.operators.cadence import cadence_curves, client_cadence
from holdfast.operators.knapsack import select_optimal_contacts
from holdfast.operators.lines import filter_client_history
from holdfast.operators.scores import latest_scores_as_of, scores_with_outcomes
from holdfast.operators.segments import get_primary_branches
from holdfast.operators.sets import active_clients
from holdfast.operators.sketches import approx_quantiles
from holdfast.operators.valuation import (
    get_valuation_dates,
    backtest_valuation,
    estimate_potential_revenue,
)
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import (
    ResultsFolder,
    resolve_results_folder,
    get_table_shapes,
)
from holdfast.workspace import materialize

_CONTACT = ("priority", "client_id", "client_rank")
_CURVE = (
    *_CONTACT,
    "cost_intervention",
    "expected_value",
    "return_per_cost",
    "cost_sum",
    "expected_value_sum",
    "return_per_cost_sum",
)

# A more conservative campaign: revised tier limits and costs, lower expected gain, smaller budget.
_REVISED_TIERS = ((12_000, 60), (12_000, 120), (8_000, 40), (8_000, 300), (5_000, 200))
REVISED_TERMS = CampaignTerms(
    budget=80_000,
    rules=tuple(
        replace(rule, limit=limit, cost=cost)
        for rule, (limit, cost) in zip(TIER_RULES, _REVISED_TIERS)
    ),
    gain_factor=0.4,
    model_accuracy=0.7,
    score_threshold=0.3,
)


class _ScoreFeedCampaign:
    """Pipeline stages for planning a campaign from the score feed."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        terms: CampaignTerms,
        output: str | None = None,
    ) -> None:
        self.data = DataFolder(spark, data_dir, output)
        self.terms = terms
        self.lines = self.data.lines()
        self.dates = get_valuation_dates(self.lines, terms.horizon)
        self.snapshot = self.dates.snapshot

    def clients(self) -> DataFrame:
        return tiers.build_risk_value_table(
            estimate_potential_revenue(self.lines, self.dates),
            latest_scores_as_of(self.data.score_feed(), self.snapshot.cutoff),
            self.data.ratings(),
            self.terms.score_threshold,
        )

    def targets(self) -> DataFrame:
        return self.terms.price_contacts(self.clients())

    def curve(self) -> DataFrame:
        return budget.budget_curve(self.targets())

    def contacts(self) -> DataFrame:
        return budget.budget_curve(self.targets(), self.terms.budget)


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    output: str | None = None,
) -> DataFrame:
    """Build and write a contact plan from sales lines and ratings: train, score, value and rank."""
    data = DataFolder(spark, data_dir, output)
    tables = run_campaign(
        data.lines(), data.ratings(), resolve_results_folder(spark, output), terms
    )
    return tables["budget_curve"]


def replan_stored_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    new_terms: CampaignTerms = REVISED_TERMS,
    output: str | None = None,
) -> DataFrame:
    """Write a campaign, replan it with ``new_terms``, and return the contacts to add or drop."""
    baseline = resolve_results_folder(spark, output)
    retention_campaign(spark, data_dir, terms=terms, output=baseline.path)
    return replan(
        spark, baseline, ResultsFolder(baseline.locate("replanned")), new_terms
    )["plan_changes"]


def current_contact_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    output: str | None = None,
) -> DataFrame:
    """Write a plan of profitable contacts, with at most one per currently active client."""
    data = DataFolder(spark, data_dir, output)
    tables = plan_for_today(
        data.lines(), data.ratings(), resolve_results_folder(spark, output), terms
    )
    return tables["budget_curve"]


def scored_client_history(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the sales lines used to value active clients, so the valuation can be audited."""
    lines = DataFolder(spark, data_dir).lines()
    dates = get_valuation_dates(lines, horizon)
    history = filter_client_history(
        lines, active_clients(lines, dates.snapshot), dates.history_end
    )
    return history.select(*lines.columns)


def client_potential_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    stop_at_cutoff: bool = False,
) -> DataFrame:
    """Estimate each active client's value from trailing-year net sales, tenure and cadence."""
    lines = DataFolder(spark, data_dir).lines()
    return estimate_potential_revenue(
        lines, get_valuation_dates(lines, horizon, stop_at_cutoff)
    )


def potential_revenue_hindsight(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest the potential revenue ranking against realised sales."""
    lines = DataFolder(spark, data_dir).lines()
    dates = get_valuation_dates(lines, horizon)
    return backtest_valuation(
        lines, estimate_potential_revenue(lines, dates), dates.snapshot
    )


def risk_value_table(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Join each active client's churn score, potential revenue and rating."""
    return _ScoreFeedCampaign(spark, data_dir, terms).clients()


def revenue_quantile_by_relationship(
    spark: SparkSession, data_dir: str, *, quantile: float = TIER_QUANTILE
) -> DataFrame:
    """Compute the exact potential revenue quantile per rating, the basis for the tier limits."""
    quantiles = tiers.revenue_quantiles(risk_value_table(spark, data_dir), quantile)
    return quantiles.withColumnRenamed(
        "revenue_quantile", f"revenue_p{round(100 * quantile)}"
    )


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, *, percent_points: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Estimate the median and upper percentiles of potential revenue per rating."""
    rated_clients = risk_value_table(spark, data_dir).filter(
        "quali_relation IS NOT NULL"
    )
    return approx_quantiles(
        rated_clients, "potential_revenue", percent_points, ["quali_relation"]
    )


def client_tiers(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Assign each valued client a tier and contact cost based on rating and potential revenue."""
    clients = risk_value_table(spark, data_dir, terms=terms)
    return tiers.assign_tiers(clients, terms.rules).drop("preds", "at_risk")


def quantile_based_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    quantile: float = TIER_QUANTILE,
) -> DataFrame:
    """Reassign tiers using per-rating quantiles and compare them with the fixed-limit tiers."""
    clients = materialize(risk_value_table(spark, data_dir, terms=terms))
    quantile_rules = tiers.rules_at_quantile(clients, terms.rules, quantile)
    return tiers.compare_tiers(clients, quantile_rules, terms.rules)


def target_expected_values(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Compute the expected gain, net value and return per cost of each candidate contact."""
    targets = _ScoreFeedCampaign(spark, data_dir, terms).targets()
    return targets.selectExpr(
        "client_id",
        "client_rank",
        "cost_intervention",
        "preds",
        "potential_revenue",
        "expected_gain",
        "expected_value",
        "return_per_cost",
    )


def budget_curve(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Rank all candidate contacts by return per cost, with cumulative spend and expected value."""
    return _ScoreFeedCampaign(spark, data_dir, terms).curve().select(*_CURVE)


def contact_list(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Select the top-ranked contacts that fit within the budget."""
    contacts = _ScoreFeedCampaign(spark, data_dir, terms).contacts()
    return contacts.selectExpr(
        *_CONTACT,
        "preds",
        "potential_revenue",
        "cost_intervention",
        "expected_value",
        "cost_sum",
    )


def contact_tier_mix(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Aggregate the contact list by tier."""
    return budget.tier_mix(_ScoreFeedCampaign(spark, data_dir, terms).contacts())


def value_at_budgets(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    budgets: Sequence[int] = (10_000, 50_000, 100_000, 300_000, 600_000, 1_000_000),
) -> DataFrame:
    """Return the contact count, spend and expected value for each budget."""
    return budget.value_at_budgets(
        _ScoreFeedCampaign(spark, data_dir, terms).curve(), budgets
    )


def optimal_budget(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Find the spend at which total expected value peaks."""
    return budget.optimal_budget(_ScoreFeedCampaign(spark, data_dir, terms).curve())


def campaign_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    gain_factors: Sequence[float] = (0.05, 0.1, 0.25, 0.5),
    model_accuracies: Sequence[float] = (0.6, 0.78, 0.9),
) -> DataFrame:
    """Measure the sensitivity of plan value and optimal budget to gain factor and model accuracy."""
    curve = _ScoreFeedCampaign(spark, data_dir, terms).curve()
    return budget.analyze_sensitivity(
        curve, gain_factors, model_accuracies, terms.budget
    )


def best_value_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    tolerance: float = 5e-5,
) -> DataFrame:
    """Select the set of clients with the highest total expected value within the budget.

    The knapsack search stops once the relative optimality gap is at most ``tolerance``.
    """
    curve = _ScoreFeedCampaign(spark, data_dir, terms).curve()
    return select_optimal_contacts(curve, terms.budget, tolerance)


def branch_contact_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: CampaignTerms = DEFAULT_TERMS,
    output: str | None = None,
) -> DataFrame:
    """Assign contacts to each client's primary branch and write them partitioned by branch."""
    campaign = _ScoreFeedCampaign(spark, data_dir, terms, output)
    contacts = materialize(campaign.contacts().select(*_CONTACT, "cost_intervention"))
    history = filter_client_history(campaign.lines, contacts, campaign.snapshot.cutoff)
    branch_lists = budget.branch_lists(contacts, get_primary_branches(history))
    # Range-partition to write hundreds of short lists in parallel and split long ones across tasks.
    num_partitions = spark.sparkContext.defaultParallelism
    repartitioned = branch_lists.repartitionByRange(
        num_partitions, "branch_id", "priority"
    )
    return resolve_results_folder(spark, output).write(
        "branch_lists", repartitioned, partition_by=["branch_id"]
    )


def campaign_hindsight(
    spark: SparkSession, data_dir: str, *, terms: CampaignTerms = DEFAULT_TERMS
) -> DataFrame:
    """Backtest the plan against actual churn among selected and unselected clients."""
    campaign = _ScoreFeedCampaign(spark, data_dir, terms)
    outcomes = active_clients(campaign.lines, campaign.snapshot)
    return budget.evaluate_realized_value(
        campaign.curve(),
        outcomes,
        terms.budget,
        terms.gain_factor,
        terms.model_accuracy,
    )


def publish_result_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Write the confusion, ROC, cadence and budget tables; return their row and column counts."""
    campaign = _ScoreFeedCampaign(spark, data_dir, DEFAULT_TERMS, output)
    outcomes = materialize(
        scores_with_outcomes(campaign.data.score_feed(), campaign.lines)
    )
    latest_run = outcomes.filter(
        F.col("score_date") == outcomes.agg(F.max("score_date")).scalar()
    )
    tables = resolve_results_folder(spark, output, file_format).write_all(
        spark,
        {
            "confusion": lambda: metrics.confusion_matrix(outcomes, ["score_date"]),
            "roc": lambda: metrics.roc_curve(latest_run),
            "cadence": lambda: cadence_curves(client_cadence(campaign.lines)),
            "budget": lambda: campaign.curve().select(*_CURVE),
        },
    )
    return get_table_shapes(tables)
