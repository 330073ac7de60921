"""Maintain a watch list of at-risk rated clients from a stream of churn scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import RATINGS, SCORE_THRESHOLD
from holdfast.operators.metrics import is_at_risk
from holdfast.operators.scores import filter_valid_scores
from holdfast.schemas import SCORE_FEED
from holdfast.sources.stored_tables import KeyedTable
from holdfast.streaming.base import StreamJob
from holdfast.workspace import materialize

_COLUMNS = """
    client_id bigint, quali_relation string,
    first_alert date, last_alert date, alert_runs bigint, peak_preds double
"""


class RiskAlertStream(StreamJob):
    """Tracks clients with one of the ``watched_ratings`` whose score ever exceeded the threshold.

    Alerts are aggregated per client in Spark's state store, so scoring runs may arrive out of
    order or be split across micro-batches.
    """

    schema = SCORE_FEED

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        ratings: DataFrame,
        watched_ratings: Sequence[str] = RATINGS,
        threshold: float = SCORE_THRESHOLD,
    ) -> None:
        super().__init__(spark, inbox, output)
        key_cols = ["client_id", "quali_relation"]
        self.rated = (
            ratings.filter(F.col("quali_relation").isin(*watched_ratings))
            .select(*key_cols)
            .distinct()
        )
        self.threshold = threshold
        self.watch_list = KeyedTable(
            spark, self.locate("watch_list"), _COLUMNS, key_cols
        )

    def updates(self) -> DataFrame:
        return (
            filter_valid_scores(self.arrivals())
            .filter(is_at_risk(self.threshold))
            .groupBy("client_id")
            .agg(
                F.expr("min(score_date) AS first_alert"),
                F.expr("max(score_date) AS last_alert"),
                F.expr("bigint(size(collect_set(score_date))) AS alert_runs"),
                F.expr("max(preds) AS peak_preds"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: state is only committed once the whole batch has been read, and a
        # join against an empty ratings table would skip that read.
        self.watch_list.upsert(materialize(batch_df).join(self.rated, "client_id"))

    def result(self) -> DataFrame:
        """Return one row for each watched rating of each alerted client."""
        return self.watch_list.read()
