"""Joins, deduplication and point-in-time lookups for the sales team's client ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize


def join_ratings(clients: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``quali_relation`` to a table with one row per client, with left join semantics.

    Each client gets one row per rating, or one row with null if unrated. Spark cannot split skew
    on the right side of a left join, so rated clients are inner-joined with ratings on the left.
    """
    clients = materialize(clients)
    ratings = ratings.select("client_id", "quali_relation")
    rated = lookup_join(ratings, clients, ["client_id"], "inner")
    unrated = clients.join(
        ratings.select("client_id").distinct(), "client_id", "left_anti"
    )
    return rated.unionByName(unrated, allowMissingColumns=True)


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep one rating per client: the first in code point order, or null if it has none."""
    return (
        ratings.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(F.min("quali_relation").alias("quali_relation"))
    )


def join_ratings_as_of(
    scores: DataFrame, ratings: DataFrame, edits: DataFrame
) -> DataFrame:
    """Join each client's highest score per run to its rating as of the start of the run date.

    ``origin`` is the rating's source: ``edit``, ``withdrawn``, ``base`` or ``none``. Scores and
    edits are unioned into one timeline per client, with at most one row per day, and ratings are
    forward-filled. This avoids a many-to-many join between a client's edits and scores.
    """
    base_ratings = deduplicate_ratings(ratings).selectExpr(
        "client_id",
        "named_struct('quali_relation', quali_relation, 'origin', 'base') AS rating",
    )
    changes = edits.selectExpr(
        "client_id",
        "date_add(date(changed_at), 1) AS score_date",
        "changed_at",
        "update_id",
        """named_struct('quali_relation', IF(is_deleted, NULL, quali_relation),
                        'origin', IF(is_deleted, 'withdrawn', 'edit')) AS rating""",
    )
    timeline = (
        scores.select("score_date", "client_id", "preds")
        .unionByName(changes, allowMissingColumns=True)
        .groupBy("client_id", "score_date")
        .agg(
            F.expr("max(preds) AS preds"),
            F.expr("max(struct(changed_at, update_id, rating)).rating AS rating"),
        )
        .unionByName(base_ratings, allowMissingColumns=True)
    )
    history_window = Window.partitionBy("client_id").orderBy(
        F.asc_nulls_first("score_date")
    )
    return (
        timeline.withColumn(
            "rating", F.last("rating", ignorenulls=True).over(history_window)
        )
        .filter("preds IS NOT NULL")
        .selectExpr(
            "score_date",
            "client_id",
            "preds",
            "rating.quali_relation",
            "coalesce(rating.origin, 'none') AS origin",
        )
    )
