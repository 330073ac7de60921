"""Tests for model training, holdout accuracy, persistence and downstream jobs."""

import math
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from holdfast.errors import NotEnoughHistoryError
from holdfast.jobs.campaign import CampaignTerms
from holdfast.jobs.promotion import ModelStore, load_model, promote_challengers
from holdfast.jobs.scoring import score_with_stored_model
from holdfast.models.backtest import backtest, tune
from holdfast.models.classifier import (
    ChurnModel,
    boosted_trees,
    random_forest,
    train_classifier,
)
from holdfast.models.clustering import CLUSTER_FEATURES, cluster_clients
from holdfast.models.explanations import feature_contributions, top_risk_reasons
from holdfast.operators.folds import build_latest_fold
from holdfast.operators.lines import filter_before_cutoff
from holdfast.operators.sets import filter_split, build_train_test_sets
from holdfast.plans import (
    features_sql,
    modelling,
    segments,
    segments_sql,
    targeting,
    targeting_sql,
)
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import ResultsFolder
from tests.builders import day, table
from tests.comparison import assert_same_rows, open_duckdb


def small_trees():
    return boosted_trees(trees=3, max_depth=3)


def area_under_curve(scores, labels) -> float:
    """Compute AUROC as the fraction of churner/non-churner pairs ranked correctly (ties: half)."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


@pytest.fixture(scope="module")
def sql(medium_dir):
    return open_duckdb(medium_dir).sql


@pytest.fixture(scope="module")
def sets(spark, medium_dir):
    splits_df = build_train_test_sets(DataFolder(spark, medium_dir).lines())
    return filter_split(splits_df, "train"), filter_split(splits_df, "test")


@pytest.fixture(scope="module")
def model(sets):
    return train_classifier(sets[0], small_trees())


def test_holdout_scores_outperform_sales_baseline(spark, medium_dir, sql):
    expected = sql(features_sql.TRAIN_TEST_SETS).df()
    test = expected[expected.split == "test"].set_index("client_id").sort_index()
    scored = modelling.score_holdout_clients(spark, medium_dir).toPandas()
    scored = scored.set_index("client_id").sort_index()
    assert scored.churn.equals(test.churn)
    assert (
        scored.preds.between(0, 1).all()
        and (scored.at_risk == (scored.preds > 0.2)).all()
    )
    assert area_under_curve(scored.preds, test.churn) > 0.8
    assert area_under_curve(-test.sales_net, test.churn) < 0.8
    assert (
        abs(scored.preds.mean() - expected[expected.split == "train"].churn.mean())
        < 0.05
    )


def test_random_labels_give_chance_level_auroc(sets):
    random_label = F.xxhash64("client_id", "cutoff") > 0
    train, test = (df.withColumn("churn", random_label) for df in sets)
    scored = train_classifier(train, small_trees()).score(test).toPandas()
    assert area_under_curve(scored.preds, scored.churn) == pytest.approx(0.5, abs=0.06)


def test_training_is_independent_of_input_partitioning(sets, model):
    retrained = train_classifier(sets[0].repartition(7), small_trees())
    assert_same_rows(retrained.score(sets[1]), model.score(sets[1]))


def test_boosting_stops_early_then_refits_on_all_rows(spark, sets, tmp_path):
    model = train_classifier(sets[0], boosted_trees(max_depth=3), fit_partitions=3)
    n_trees = model.classifier.getNumTrees
    fixed = train_classifier(
        sets[0], boosted_trees(n_trees, 3, stop_early=False), fit_partitions=3
    )
    assert 1 < n_trees < 100
    assert_same_rows(model.score(sets[1]), fixed.score(sets[1]))
    model.save(spark, str(tmp_path))
    assert ChurnModel.load(spark, str(tmp_path)).fit_partitions == 3


def test_model_save_and_load_preserves_scores(spark, sets, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = ChurnModel.load(spark, str(tmp_path))
    assert (loaded.features, loaded.horizon) == (model.features, 60)
    assert_same_rows(loaded.score(sets[1]), model.score(sets[1]))


def test_missing_features_are_zero_filled_and_infinite_values_are_scored(sets):
    edge_case_sql = (
        "array(0, NULL, double('NaN'), double('Infinity'), -1e308)[int(client_id % 5)]"
    )
    train, test = (
        df.withColumn("avg_time_purchase", F.expr(edge_case_sql)) for df in sets
    )
    model = train_classifier(train, small_trees())
    imputed = test.fillna(0.0, "avg_time_purchase")
    assert model.score(test).where("preds BETWEEN 0 AND 1").count() == test.count()
    assert_same_rows(
        *[model.score(df).select("client_id", "preds") for df in (test, imputed)]
    )


@pytest.mark.parametrize("learner", [small_trees, lambda: random_forest(3, 2)])
def test_model_trained_without_churners_flags_no_clients(sets, learner):
    model = train_classifier(sets[0].withColumn("churn", F.lit(False)), learner())
    assert model.score(sets[1]).agg(F.max("preds")).first()[0] <= 0.2


def test_empty_train_set_raises_not_enough_history(spark, empty_dir):
    with pytest.raises(NotEnoughHistoryError, match="train set is empty"):
        modelling.train_churn_model(spark, empty_dir)


def test_model_without_splits_has_zero_importances_and_no_reasons(spark, sets):
    model = train_classifier(
        sets[0].limit(10).withColumn("churn", F.lit(True)), small_trees()
    )
    assert {row.importance for row in model.importances(spark).collect()} == {0.0}
    assert_same_rows(
        top_risk_reasons(model, sets[1]).select("client_id", "feature"),
        sets[1].select("client_id", F.lit(None)),
    )


def test_importances_cover_saved_model_features_and_sum_to_one(
    spark, small_dir, tmp_path
):
    rows = modelling.train_churn_model(spark, small_dir, output=str(tmp_path)).collect()
    train = (
        open_duckdb(small_dir)
        .sql(features_sql.TRAIN_TEST_SETS)
        .filter("split = 'train'")
        .df()
    )
    assert [row.feature for row in rows] == ChurnModel.load(
        spark, f"{tmp_path}/model"
    ).features
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row[2:] for row in rows} == {(len(train), train.churn.sum())}


def test_backtest_meets_auroc_threshold_in_every_fold_and_writes_report(
    spark, medium_dir, sql, tmp_path
):
    folds = modelling.churn_backtest(spark, medium_dir, output=str(tmp_path))
    sizes = sql(features_sql.FOLD_SUMMARY)
    assert_same_rows(
        folds.selectExpr(
            "fold", "test_cutoff", "tn + fp + fn + tp", "fn + tp", "test_churn_rate"
        ),
        sizes.filter("split = 'test'")
        .select("* EXCLUDE (split, last_purchase_date)")
        .fetchall(),
    )
    assert_same_rows(
        folds.select("fold", "train_clients", "train_churn_rate"),
        sizes.filter("split = 'train'")
        .select("fold, client_count, churn_rate")
        .fetchall(),
    )
    aurocs = [row.auroc for row in folds.orderBy("fold").collect()]
    assert min(aurocs) > 0.78

    roc = spark.read.parquet(f"{tmp_path}/roc").orderBy("point_no").toPandas()
    summary = (
        spark.read.parquet(f"{tmp_path}/summary").where("metric = 'auroc'").first()
    )
    confusion = spark.read.parquet(f"{tmp_path}/confusion")
    assert np.trapezoid(roc.tpr, roc.fpr) == pytest.approx(aurocs[0])
    assert (summary.mean, summary.std_dev) == pytest.approx(
        (np.mean(aurocs), np.std(aurocs))
    )
    assert_same_rows(confusion, folds.where("fold = 0").select(confusion.columns))


def test_backtest_accepts_custom_learner_and_returns_splits_and_model(spark, odd_dir):
    lines = DataFolder(spark, odd_dir).lines()
    trials = backtest(
        lines, folds=2, learners={"linear": LogisticRegression(maxIter=5)}
    )
    assert [trial.fold.number for trial in trials] == [0, 1]
    for trial in trials:
        scored = trial.model.score(trial.test).toPandas()
        assert trial.figures["train_clients"] == trial.train.count()
        assert trial.figures["auroc"] == pytest.approx(
            area_under_curve(scored.preds, scored.churn)
        )
        assert trial.figures["baseline_auroc"] == pytest.approx(
            area_under_curve(-scored.sales_net, scored.churn)
        )


def test_single_fold_summary_has_zero_std_dev(spark, small_dir):
    for row in modelling.backtest_summary(spark, small_dir, folds=1).collect():
        assert (row.fold_count, row.std_dev) == (1, 0)
        assert 0.5 < row.min_value == row.mean == row.max_value


def test_both_model_families_outperform_baseline(spark, medium_dir):
    report = modelling.model_family_comparison(spark, medium_dir, folds=2).toPandas()
    assert sorted(report.model_family) == ["boosted_trees"] * 2 + ["random_forest"] * 2
    assert (report.auroc > report.baseline_auroc).all()
    assert np.allclose(
        report.mean_auroc, report.groupby("model_family").auroc.transform("mean")
    )


def test_model_outperforms_baseline_at_every_horizon(spark, medium_dir, sql):
    [(latest_purchase_date,)] = sql(f"SELECT {features_sql.LATEST_PURCHASE}").fetchall()
    rows = modelling.horizon_sensitivity_backtest(spark, medium_dir).collect()
    assert [(latest_purchase_date - row.test_cutoff).days for row in rows] == [
        30,
        60,
        90,
    ]
    assert all(row.auroc > row.baseline_auroc for row in rows)


def test_tuning_reports_holdout_auroc_and_saves_best_model_only(
    spark, medium_dir, tmp_path
):
    results = modelling.tuned_churn_model(
        spark, medium_dir, depths=(1, 2), output=str(tmp_path)
    )
    best, *others = sorted(results.collect(), key=lambda row: -row.validation_auroc)
    saved_classifier = ChurnModel.load(spark, f"{tmp_path}/model").classifier
    assert best.chosen and best.holdout_auroc > 0.8
    assert [(row.chosen, row.holdout_auroc) for row in others] == [(False, None)] * 3
    assert (saved_classifier.getMaxDepth(), saved_classifier.getStepSize()) == best[:2]


def test_holdout_labels_do_not_leak_into_tuning(spark, small_dir):
    lines = DataFolder(spark, small_dir).lines()
    in_label_window = F.col("date_order") >= build_latest_fold(lines).test.cutoff
    relabelled = lines.withColumn(
        "client_id", F.col("client_id") + in_label_window.cast("int")
    )
    (before, model), (after, retuned) = (
        tune(df, (1, 2), (0.3,)) for df in (lines, relabelled)
    )
    assert_same_rows(before.drop("holdout_auroc"), after.drop("holdout_auroc"))
    assert model.classifier.getNumTrees == retuned.classifier.getNumTrees
    assert before.where("chosen").first() != after.where("chosen").first()


def test_challenger_is_promoted_only_if_it_outperforms_incumbent(
    spark, small_dir, tmp_path
):
    lines = DataFolder(spark, small_dir).lines()
    store = ModelStore(spark, str(tmp_path))
    latest, middle, oldest = backtest(lines, folds=3, learners={"small": small_trees()})
    inverted = train_classifier(
        oldest.train.withColumn("churn", ~F.col("churn")), small_trees()
    )
    scored = middle.model.score(latest.test).toPandas()
    incumbent_auroc = float(area_under_curve(scored.preds, scored.churn))
    weaker_trial = replace(
        latest, figures={**latest.figures, "auroc": incumbent_auroc - 0.01}
    )
    decisions = promote_challengers(
        [weaker_trial, middle, replace(oldest, model=inverted)], store
    )
    assert_same_rows(
        decisions.select("fold", "incumbent_fold", "promoted"),
        [(2, None, True), (1, 2, True), (0, 1, False)],
    )
    assert decisions.where("fold = 0").first().incumbent_auroc == pytest.approx(
        incumbent_auroc
    )
    active_model = load_model(spark, store.path)
    assert_same_rows(active_model.score(latest.test), middle.model.score(latest.test))


def test_stored_campaign_is_replanned_with_new_terms(spark, small_dir, tmp_path):
    terms = CampaignTerms(budget=3_000)
    new_terms = replace(targeting.REVISED_TERMS, budget=2_500)
    changes = targeting.replan_stored_campaign(
        spark, small_dir, terms=terms, new_terms=new_terms, output=str(tmp_path)
    ).collect()
    scored = spark.read.parquet(f"{tmp_path}/scored_clients")
    rescored = ChurnModel.load(spark, f"{tmp_path}/model").score(scored.drop("preds"))
    scores = [(row.client_id, row.preds) for row in changes]
    assert_same_rows(rescored.select("client_id", "preds"), scores)

    clients = {row.client_id: row for row in changes}
    offers = []
    for client_id, rating in DataFolder(spark, small_dir).ratings().collect():
        for rule in new_terms.rules if client_id in clients else ():
            revenue = clients[client_id].potential_revenue
            preds = clients[client_id].preds
            if rule.rating == rating and (revenue < rule.limit) == (
                rule.side == "below"
            ):
                offers.append(
                    (-0.4 * preds * revenue / rule.cost, client_id, rule.cost)
                )
    offers.sort()
    selected = [
        offer for offer, n in zip(offers, accumulate(o[2] for o in offers)) if n < 2_500
    ]
    old_ids = {
        row.client_id
        for row in spark.read.parquet(f"{tmp_path}/contact_list").collect()
    }
    change_types = [["none", "added"], ["dropped", "kept"]]
    for row in changes:
        assert row.new_spend == sum(
            cost for _, client, cost in selected if client == row.client_id
        )
        assert (
            row.plan_change == change_types[row.client_id in old_ids][row.new_spend > 0]
        )
        assert row.at_risk == (row.preds > 0.3)
    assert len({row.plan_change for row in changes}) == 4


def test_stored_model_explanations_match_published_scores(
    spark, small_dir, model, tmp_path
):
    results = ResultsFolder(str(tmp_path))
    model.save(spark, path := results.locate("model"))
    scores = score_with_stored_model(
        DataFolder(spark, small_dir).lines(), path, results
    )
    reasons = modelling.churn_risk_explanations(spark, small_dir, model_path=path)
    assert_same_rows(
        reasons.select("client_id", "preds").distinct(),
        scores.where("at_risk").select("client_id", "preds"),
    )


def test_scoring_overwrites_only_its_own_date_partition(spark, small_dir, tmp_path):
    current = modelling.score_current_clients(
        spark, small_dir, output=str(tmp_path)
    ).collect()
    snapshot = open_duckdb(small_dir).sql(features_sql.FEATURE_SNAPSHOT)
    assert_same_rows(
        [row[:4] for row in current],
        snapshot.select("client_id, cutoff, sales_net, avg_time_purchase").fetchall(),
    )

    lines = DataFolder(spark, small_dir).lines()
    results = ResultsFolder(str(tmp_path))
    earlier_lines = filter_before_cutoff(lines, day("2025-06-01"))
    earlier = score_with_stored_model(
        earlier_lines, results.locate("model"), results
    ).collect()
    score_with_stored_model(lines, results.locate("model"), results)
    stored = spark.read.parquet(results.locate("scores")).select(*current[0].asDict())
    assert earlier and earlier[0].score_date < current[0].score_date
    assert_same_rows(stored, earlier + current)


def test_contributions_sum_to_log_odds_minus_constant_base_value(sets, model):
    rows = (
        feature_contributions(model, sets[1]).select("preds", "contributions").collect()
    )
    base_values = [
        math.log(preds / (1 - preds)) - sum(contribs) for preds, contribs in rows
    ]
    assert len({row.preds for row in rows}) > 10
    assert max(base_values) - min(base_values) < 1e-9


def test_top_reason_is_the_feature_that_determines_the_label(sets):
    train, test = (
        df.withColumn("churn", F.expr("return_count_now > 0")) for df in sets
    )
    reasons = top_risk_reasons(train_classifier(train, small_trees()), test).where(
        "reason_rank = 1"
    )
    churners = test.where("churn").collect()
    assert_same_rows(
        reasons.select("client_id", "feature", "feature_value"),
        [(row.client_id, "return_count_now", row.return_count_now) for row in churners],
    )


def test_reasons_are_ranked_by_contribution(spark, small_dir):
    reasons = modelling.churn_risk_explanations(spark, small_dir).toPandas()
    assert reasons.reason_rank.max() == 3 and (reasons.preds > 0.2).all()
    for _, rows in (
        reasons.dropna(subset="feature").sort_values("reason_rank").groupby("client_id")
    ):
        assert (
            list(rows.reason_rank) == [1, 2, 3][: len(rows)] and rows.feature.is_unique
        )
        assert (
            rows.contribution.is_monotonic_decreasing and (rows.contribution > 0).all()
        )


def test_campaign_ranks_all_targets_and_writes_reports(spark, odd_dir, tmp_path):
    terms = CampaignTerms(budget=3_000)
    plan = targeting.retention_campaign(
        spark, odd_dir, terms=terms, output=str(tmp_path)
    )
    expected = open_duckdb(odd_dir).sql(targeting_sql.TARGETABLE_TEST_CLIENTS)
    assert_same_rows(plan.select(expected.columns), expected.fetchall())

    rows = plan.orderBy("priority").collect()
    assert [row.priority for row in rows] == [*range(1, len(rows) + 1)]
    assert rows == sorted(
        rows, key=lambda r: (-r.return_per_cost, r.client_id, r.client_rank)
    )
    assert [row.cost_sum for row in rows] == [
        *accumulate(row.cost_intervention for row in rows)
    ]
    values = [
        0.5 * r.preds * r.potential_revenue - r.cost_intervention / 0.78 for r in rows
    ]
    assert [row.expected_value_sum for row in rows] == pytest.approx(
        [*accumulate(values)]
    )

    contacted = [row for row in rows if row.cost_sum < 3_000]
    assert contacted == [row for row in rows if row.contacted] != rows
    assert_same_rows(spark.read.parquet(f"{tmp_path}/contact_list"), contacted)
    for name in ("tier_mix", "value_at_budget", "optimal_budget", "confusion", "roc"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0


def test_current_contact_plan_uses_current_scores_and_values(spark, small_dir):
    plan = targeting.current_contact_plan(spark, small_dir)
    expected = open_duckdb(small_dir).sql(targeting_sql.TARGETABLE_CURRENT_CLIENTS)
    scores = modelling.score_current_clients(spark, small_dir).select(
        "client_id", "preds"
    )
    offers = expected.df().merge(scores.toPandas())
    offers["value"] = offers.eval(
        "0.5 * preds * potential_revenue - cost_intervention / 0.78"
    )
    best_values = offers[offers.value > 0].groupby("client_id").value.max()
    assert_same_rows(plan.select("client_id", "expected_value"), best_values.items())
    assert 0 < len(best_values) < offers.client_id.nunique() < len(offers)
    assert set(plan.select(scores.columns).collect()) <= set(scores.collect())


def test_k_means_clusters_converge(spark, medium_dir, sql, tmp_path):
    clustered = segments.churn_pattern_clusters(spark, medium_dir, output=str(tmp_path))
    assert_same_rows(
        clustered.drop("cluster_no"), sql(segments_sql.CLUSTER_FEATURES_SQL).fetchall()
    )

    clients = clustered.toPandas()
    points = clients[list(CLUSTER_FEATURES)].to_numpy(float)
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[clients.cluster_no == n].mean(0) for n in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == clients.cluster_no).mean() >= 0.98
    assert ((points - centroids[clients.cluster_no]) ** 2).sum() <= 0.65 * (
        points**2
    ).sum()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cluster_summary").select(
            "cluster_no", "client_count"
        ),
        clients.cluster_no.value_counts().items(),
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_identical_clients_share_one_cluster(spark, count):
    schema = "client_id int, sales_net int, perc_sales_net double, avg_time_purchase double, "
    schema += "ret_pct_now double, churn boolean"
    features = table(
        spark, schema, [(n, 7, 0.1, None, 3.0, False) for n in range(count)]
    )
    rows = cluster_clients(
        features, table(spark, "client_id int, family_count int", [])
    ).collect()
    assert len(rows) == count and len({row.cluster_no for row in rows}) <= 1
