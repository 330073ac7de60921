"""Cluster active clients by purchase behaviour to find patterns associated with churn."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import SEED
from holdfast.models.classifier import default_fit_partitions, repartition_for_fitting
from holdfast.operators.sets import churn_count_aggregates
from holdfast.workspace import materialize

# K-means input features. Log transforms and a cap keep outliers from forming their own clusters.
CLUSTER_FEATURES = {
    "log_sales": "ln(1 + double(sales_net))",
    "recent_share": "perc_sales_net",
    "log_cadence": "coalesce(ln(1 + avg_time_purchase), 0)",
    "return_rate": "least(ret_pct_now, 1)",
    "family_count": "coalesce(family_count, 0)",
}


def cluster_clients(
    features_df: DataFrame,
    family_counts_df: DataFrame,
    num_clusters: int = 6,
    seed: int = SEED,
    fit_partitions: int | None = None,
) -> DataFrame:
    """Assign a k-means ``cluster_no`` to each client in a labelled snapshot.

    Clustering uses the standardised ``CLUSTER_FEATURES``. The label is passed through unused.
    """
    clients_df = materialize(
        features_df.join(family_counts_df, "client_id", "left").selectExpr(
            "client_id",
            *[f"{expr} AS {name}" for name, expr in CLUSTER_FEATURES.items()],
            "churn",
        )
    )
    client_count, *feature_stats = clients_df.selectExpr(
        "count(*)",
        *[
            f"struct(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), NULL))"
            for c in CLUSTER_FEATURES
        ],
    ).first()
    output_cols = ["client_id", "cluster_no", *CLUSTER_FEATURES, "churn"]
    if not client_count:
        return clients_df.withColumn("cluster_no", F.lit(0)).select(*output_cols)

    standardised_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
    ]
    vectors_df = clients_df.withColumn(
        "features", array_to_vector(F.array(*standardised_cols))
    )
    # The tolerance is in standard deviations. Smaller centroid shifts rarely change assignments.
    # Avoid the block solver, which fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.005,
        solver="row",
        predictionCol="cluster_no",
    )
    num_partitions = fit_partitions or default_fit_partitions(features_df.sparkSession)
    return (
        kmeans.fit(repartition_for_fitting(vectors_df, num_partitions))
        .transform(vectors_df)
        .select(*output_cols)
    )


def cluster_summary(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, churn rate and centroid in unstandardised feature units."""
    centroid_aggs = [F.avg(name).alias(name) for name in CLUSTER_FEATURES]
    return clustered_df.groupBy("cluster_no").agg(
        *churn_count_aggregates(), *centroid_aggs
    )
