"""Build a retention campaign's contact list from sales lines and client ratings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import config
from holdfast.concurrency import run_concurrently
from holdfast.config import TierRule
from holdfast.errors import SetupError
from holdfast.jobs.backtest import get_evaluation_table_builders
from holdfast.jobs.scoring import fit_latest_model
from holdfast.models.backtest import FoldDatasets
from holdfast.models.classifier import ChurnModel, boosted_trees
from holdfast.operators import budget, tiers
from holdfast.operators.folds import build_latest_fold
from holdfast.operators.metrics import flag_at_risk
from holdfast.operators.ratings import join_ratings
from holdfast.operators.valuation import (
    ValuationDates,
    get_valuation_dates,
    estimate_potential_revenue,
)
from holdfast.sources import folders
from holdfast.sources.results import ResultsFolder

PLAN_COLUMNS = (
    "priority",
    "client_id",
    "quali_relation",
    "client_rank",
    "cost_intervention",
    "potential_revenue",
    "preds",
    "expected_value",
    "return_per_cost",
    "cost_sum",
    "expected_value_sum",
)


@dataclass(frozen=True)
class CampaignTerms:
    """Business parameters of a retention campaign."""

    budget: int = config.BUDGET
    horizon: int = config.HORIZON_DAYS
    rules: Sequence[TierRule] = config.TIER_RULES
    gain_factor: float = config.GAIN_FACTOR
    model_accuracy: float = config.MODEL_ACCURACY
    score_threshold: float = config.SCORE_THRESHOLD

    def __post_init__(self) -> None:
        if not 0 < self.model_accuracy <= 1:
            raise ValueError(
                f"the model's accuracy must lie in (0, 1], not {self.model_accuracy}"
            )

    def price_contacts(self, clients_df: DataFrame) -> DataFrame:
        """Assign tiers and compute the expected value of contacting each tiered client."""
        tiered_df = tiers.assign_tiers(clients_df, self.rules)
        return tiers.compute_expected_values(
            tiered_df, self.gain_factor, self.model_accuracy
        )


DEFAULT_TERMS = CampaignTerms()


def run_campaign(
    lines: DataFrame,
    ratings: DataFrame,
    results: ResultsFolder,
    terms: CampaignTerms = DEFAULT_TERMS,
    learner: Estimator | None = None,
    channels: Sequence[str] = config.CHANNELS,
) -> dict[str, DataFrame]:
    """Train a model, plan a campaign for the latest test set and return the written tables.

    ``budget_curve`` ranks all eligible clients and ``contact_list`` holds those within budget.
    Other tables report model metrics and the expected value at the given and optimal budgets. The
    ``model`` and ``scored_clients`` are saved for explanations and for :func:`replan`.
    """
    spark = lines.sparkSession
    dates = get_valuation_dates(lines, terms.horizon)
    learners = {"campaign": learner or boosted_trees()}
    (trial,), revenue_df = run_concurrently(
        spark,
        lambda: FoldDatasets(lines, [dates.fold], channels).run_trials(
            learners, threshold=terms.score_threshold, baseline=False
        ),
        lambda: estimate_potential_revenue(lines, dates),
    )
    plan_tables, evaluation_tables = run_concurrently(
        spark,
        lambda: _write_campaign(
            trial.model, trial.test, revenue_df, ratings, results, terms
        ),
        lambda: results.write_all(spark, get_evaluation_table_builders(trial)),
    )
    return plan_tables | evaluation_tables


def plan_for_today(
    lines: DataFrame,
    ratings: DataFrame,
    results: ResultsFolder,
    terms: CampaignTerms = DEFAULT_TERMS,
    learner: Estimator | None = None,
    channels: Sequence[str] = config.CHANNELS,
) -> dict[str, DataFrame]:
    """Plan a campaign like :func:`run_campaign`, but for currently active clients.

    The model is trained on the latest labels, so there is no holdout set to evaluate it on. Because
    sales acts on this plan, it is deduplicated by client and includes only profitable contacts.
    """
    fold = build_latest_fold(lines, terms.horizon)
    (model, features_df), revenue_df = run_concurrently(
        lines.sparkSession,
        lambda: fit_latest_model(lines, fold, learner, channels),
        lambda: estimate_potential_revenue(lines, ValuationDates.for_today(fold)),
    )
    return _write_campaign(
        model, features_df, revenue_df, ratings, results, terms, for_today=True
    )


def replan(
    spark: SparkSession,
    campaign: ResultsFolder,
    results: ResultsFolder,
    terms: CampaignTerms,
) -> dict[str, DataFrame]:
    """Recompute a saved campaign's plan with new terms, without refitting or reading sales lines.

    The new plan is written to a separate folder. ``plan_changes`` holds each scored client's spend
    and value in both plans, with a status of ``kept``, ``dropped``, ``added`` or ``none``.
    """
    if not folders.exists(spark, campaign.locate("contact_list")):
        raise SetupError(f"{campaign.path} holds no campaign")
    if results.locate("contact_list") == campaign.locate("contact_list"):
        raise SetupError(
            "the new plan needs a folder of its own, so that the first is kept"
        )
    scored_df = campaign.read(spark, "scored_clients")
    for_today = scored_df.filter("churn IS NOT NULL").isEmpty()
    tables = _write_plan(
        campaign.read(spark, "rated_clients"), results, terms, for_today
    )

    def sum_by_client(contacts_df: DataFrame, prefix: str) -> DataFrame:
        return contacts_df.groupBy("client_id").agg(
            F.sum("cost_intervention").alias(f"{prefix}_spend"),
            F.sum("expected_value").alias(f"{prefix}_value"),
        )

    clients_df = scored_df.select("client_id", "churn", "preds", "potential_revenue")
    change_expr = """CASE WHEN old_spend > 0 THEN IF(new_spend > 0, 'kept', 'dropped')
                     ELSE IF(new_spend > 0, 'added', 'none') END"""
    changes_df = (
        flag_at_risk(clients_df, terms.score_threshold)
        .join(
            sum_by_client(campaign.read(spark, "contact_list"), "old"),
            "client_id",
            "left",
        )
        .join(sum_by_client(tables["contact_list"], "new"), "client_id", "left")
        .fillna(0, ["old_spend", "old_value", "new_spend", "new_value"])
        .withColumn("plan_change", F.expr(change_expr))
    )
    return tables | {"plan_changes": results.write("plan_changes", changes_df)}


def _write_campaign(
    model: ChurnModel,
    features_df: DataFrame,
    revenue_df: DataFrame,
    ratings: DataFrame,
    results: ResultsFolder,
    terms: CampaignTerms,
    for_today: bool = False,
) -> dict[str, DataFrame]:
    def score_and_plan() -> dict[str, DataFrame]:
        scored_df = model.score(
            features_df.select("client_id", "cutoff", *model.features, "churn")
        )
        scored_df = scored_df.join(
            revenue_df.select("client_id", "potential_revenue"), "client_id", "left"
        )
        scored_df = results.write(
            "scored_clients", flag_at_risk(scored_df, terms.score_threshold)
        )
        rated_df = join_ratings(
            scored_df.select("client_id", "preds", "potential_revenue"), ratings
        )
        return _write_plan(
            results.write("rated_clients", rated_df), results, terms, for_today
        )

    spark = features_df.sparkSession
    model_path = results.locate("model")
    return run_concurrently(
        spark, score_and_plan, lambda: model.save(spark, model_path)
    )[0]


def _write_plan(
    clients_df: DataFrame, results: ResultsFolder, terms: CampaignTerms, for_today: bool
) -> dict[str, DataFrame]:
    targets_df = terms.price_contacts(clients_df)
    ranked_df = budget.budget_curve(
        budget.select_profitable_contacts(targets_df) if for_today else targets_df
    )
    is_contacted = budget.is_within_budget(terms.budget).alias("contacted")
    curve_df = results.write(
        "budget_curve", ranked_df.select(*PLAN_COLUMNS, is_contacted)
    )
    contacts_df = budget.contact_list(curve_df, terms.budget)
    report_builders = {
        "contact_list": lambda: contacts_df,
        "tier_mix": lambda: budget.tier_mix(contacts_df),
        "value_at_budget": lambda: budget.value_at_budgets(curve_df, [terms.budget]),
        "optimal_budget": lambda: budget.optimal_budget(curve_df),
    }
    return {
        "budget_curve": curve_df,
        **results.write_all(clients_df.sparkSession, report_builders),
    }
