"""Persistent table of the current rating for each client."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.ratings import deduplicate_ratings
from holdfast.schemas import RATING_EDITS, enforce_schema
from holdfast.sources.results import empty_table
from holdfast.sources.stored_tables import KeyedTable


class CurrentRatings:
    """The latest rating for each client, by ``changed_at`` with ``update_id`` as tie-breaker.

    Deletes are stored as tombstones and filtered out on read, so an older, late-arriving edit
    cannot restore a deleted client.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            RATING_EDITS.toDDL(),
            ["client_id"],
            precedence=["changed_at", "update_id"],
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Load the initial ratings. They have no timestamp, so any edit takes precedence."""
        empty_df = empty_table(self.table.spark, RATING_EDITS)
        self.table.upsert(
            empty_df.unionByName(deduplicate_ratings(ratings), allowMissingColumns=True)
        )

    def apply(self, edits_df: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes. Idempotent and order-independent."""
        self.table.upsert(enforce_schema(edits_df, RATING_EDITS, "rating edits"))

    def read(self) -> DataFrame:
        """Return the current ratings and their edit timestamps, excluding deleted clients."""
        current_df = self.table.read().filter("is_deleted IS NOT TRUE")
        return current_df.select("client_id", "quali_relation", "changed_at")
