"""Queries that analyse churn patterns across client segments."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import HORIZON_DAYS
from holdfast.models.clustering import cluster_clients, cluster_summary
from holdfast.operators import segments
from holdfast.operators.features import build_labelled_features
from holdfast.operators.folds import build_latest_fold
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder


def client_profile_table(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write one row per buyer, joining purchase history with account, branch and product data."""
    data = DataFolder(spark, data_dir, output)
    profiles = segments.client_profiles(
        data.lines(), data.accounts(), data.products(), data.branches(), horizon
    )
    return resolve_results_folder(spark, output).write("client_profiles", profiles)


def churn_by_segment(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate churn and churned clients' sales by trade and client size, with subtotals."""
    data = DataFolder(spark, data_dir)
    lines = data.lines()
    return segments.churn_by_segment(
        lines, data.accounts(), build_latest_fold(lines, horizon).test
    )


def churn_by_branch(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Count, per branch, the clients who churned and those who only switched branches."""
    data = DataFolder(spark, data_dir)
    lines = data.lines()
    return segments.churn_by_branch(
        lines, data.branches(), build_latest_fold(lines, horizon).test
    )


def churn_by_product_family(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute churn rate and lift per product family, separately for purchases and returns."""
    data = DataFolder(spark, data_dir)
    lines = data.lines()
    snapshot = build_latest_fold(lines, horizon).test
    return segments.churn_by_product_family(lines, data.products(), snapshot)


def churn_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Cluster active clients by behaviour and write each cluster's size, centroid and churn rate."""
    data = DataFolder(spark, data_dir, output)
    results = resolve_results_folder(spark, output)
    lines = data.lines()
    snapshot = build_latest_fold(lines, horizon).test
    family_counts = segments.count_product_families(lines, data.products(), snapshot)
    clustered = cluster_clients(
        build_labelled_features(lines, [snapshot]), family_counts, clusters
    )
    results.write("cluster_summary", cluster_summary(clustered))
    return clustered
