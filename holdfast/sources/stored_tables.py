"""Versioned Parquet tables with atomic, crash-safe batch updates.

Plain Parquet cannot be updated in place, and overwriting a job's own input loses data if the job
fails. Each change is therefore written to a new version folder and committed by creating a marker
file for that version. Readers never see partial writes, and uncommitted folders are overwritten.

The latest marker references every folder in the table, so older versions never need listing. Each
table supports one writer at a time. Nothing is deleted automatically; ``superseded_folders``
returns the folders eligible for cleanup.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import SetupError
from holdfast.sources import folders
from holdfast.sources.results import empty_table

# Change sets are compacted into the base snapshot once they reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class _CommitMarker:
    """A committed version, with its ``live`` folders and writer-supplied metadata in ``facts``."""

    number: int = -1
    batch: str | None = None
    live: list[str] = field(default_factory=list)
    facts: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    columns: str

    def facts(self) -> dict[str, str]:
        """Return the latest committed value of each metadata key."""
        return self._newest().facts

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current version."""
        return [self._locate(name) for name in self._newest().live]

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders, which can be deleted once in-flight reads have finished."""
        latest, superseded = self._newest(), []
        live = set(latest.live)
        partly_live = {name.partition("/")[0] for name in live} - live
        for version in map(_version_folder, range(latest.number + 1)):
            if version in partly_live:
                superseded += [
                    name for name in self._partitions_of(version) if name not in live
                ]
            elif version not in live:
                superseded.append(version)
        return [self._locate(name) for name in superseded]

    def _locate(self, *names: str) -> str:
        return folders.join(self.path, *names)

    def _marker_file(self, number: int) -> str:
        return self._locate("_versions", f"{number:06d}.json")

    def _marker(self, number: int) -> _CommitMarker:
        return _CommitMarker(
            **json.loads(folders.read_text(self.spark, self._marker_file(number)))
        )

    def _newest(self) -> _CommitMarker:
        """Find the latest commit marker by binary search, relying on contiguous version numbers."""

        def is_missing(number: int) -> bool:
            return not folders.exists(self.spark, self._marker_file(number))

        if is_missing(0):
            if folders.find_first_data_file(self.spark, self._locate("_versions")):
                raise SetupError(
                    f"{self.path} has markers of another layout; build it anew"
                )
            return _CommitMarker()
        upper = 1
        while not is_missing(upper):
            upper *= 2
        return self._marker(
            bisect_left(range(upper), True, upper // 2 + 1, key=is_missing) - 1
        )

    def _partitions_of(self, version: str) -> list[str]:
        names = folders.list_names(self.spark, self._locate(version))
        return [f"{version}/{name}" for name in names if "=" in name]

    def _write_after(
        self, latest: _CommitMarker, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        version = _version_folder(latest.number + 1)
        rows.write.option("partitionOverwriteMode", "static").parquet(
            self._locate(version), mode="overwrite", partitionBy=list(partition_by)
        )
        return version

    def _commit_after(
        self,
        latest: _CommitMarker,
        live: list[str],
        metadata: dict[str, str],
        batch: str | None = None,
    ) -> None:
        marker = _CommitMarker(latest.number + 1, batch, live, latest.facts | metadata)
        folders.touch(
            self.spark, self._marker_file(marker.number), json.dumps(asdict(marker))
        )

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        """Read the given folders, including the ``version`` that wrote each row."""
        schema = StructType.fromDDL(f"{self.columns}, version int")
        if not folder_names:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._locate, folder_names)).selectExpr(
            *schema.names
        )


def _version_folder(number: int) -> str:
    return f"version={number}"


@dataclass(frozen=True)
class PartitionedTable(_VersionedTable):
    """A date-partitioned aggregate table. Each batch rewrites only the affected partitions.

    ``combine`` aggregates rows with the table's ``columns`` into one row per key.
    """

    partition_column: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self._newest().live).drop("version")

    def merge(
        self,
        rows: DataFrame,
        batch: str,
        partitions: DataFrame | None = None,
        **metadata: str,
    ) -> bool:
        """Merge a batch unless its ID is already committed, and return whether it was merged.

        Finding the affected partitions requires a scan of ``rows``. Callers can avoid it by passing
        ``partitions``, a DataFrame with the same values in the partition column.
        """
        latest = self._newest()
        if not self._claim(batch, latest):
            return False
        live = {name.partition("/")[2]: name for name in latest.live}
        if live:
            source_df = rows if partitions is None else partitions
            values = (
                source_df.selectExpr(f"string({self.partition_column})")
                .distinct()
                .collect()
            )
            affected = live.keys() & {
                f"{self.partition_column}={value}" for (value,) in values
            }
            existing_df = self._scan(
                [live.pop(partition) for partition in sorted(affected)]
            )
            rows = existing_df.drop("version").unionByName(rows)
        # Rebalancing writes a small partition as one file and splits a large one across many.
        rebalanced_df = self.combine(rows).hint("rebalance", self.partition_column)
        version = self._write_after(latest, rebalanced_df, [self.partition_column])
        written = self._partitions_of(version)
        if partitions is not None and any(
            name.partition("/")[2] in live for name in written
        ):
            raise ValueError(
                f"batch {batch} touches a stored partition that was not listed"
            )
        self._commit_after(latest, [*live.values(), *written], metadata, batch)
        return True

    def _claim(self, batch: str, latest: _CommitMarker) -> bool:
        """Record the batch's target version, or return False if the batch is already committed."""
        claim_path = self._locate("_batches", f"batch-{quote(batch, safe='')}")
        version = folders.read_text(self.spark, claim_path)
        if (
            version
            and int(version) <= latest.number
            and self._marker(int(version)).batch == batch
        ):
            return False
        folders.write_text(self.spark, claim_path, str(latest.number + 1))
        return True


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one current row per key, for updates spread across the key space.

    An upsert writes only the changed rows. Reads deduplicate by key, keeping the row with the
    highest ``precedence`` values and breaking ties by latest version. After ``max_change_sets``
    upserts, the next one compacts the change sets into one, rewriting the base snapshot only if
    they are large relative to it. If the selected row matches the SQL predicate ``deleted_when``,
    it acts as a tombstone and deletes its key.
    """

    key: Sequence[str]
    precedence: Sequence[str] = ()
    deleted_when: str = "false"
    max_change_sets: int = 10

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` may filter on key columns before any shuffle."""
        live = self._newest().live
        stored_df = key_filter(self._scan(live))
        return (
            stored_df.drop("version") if len(live) <= 1 else self._survivors(stored_df)
        )

    def upsert(self, rows: DataFrame, **metadata: str) -> None:
        """Insert or replace rows by key. This operation is idempotent."""
        latest = self._newest()
        retained = latest.live
        if not 0 < len(retained) <= self.max_change_sets:
            sizes = [
                folders.size_in_bytes(self.spark, self._locate(name))
                for name in retained
            ]
            retained = (
                retained[:1]
                if sum(sizes[1:]) < _COMPACTION_THRESHOLD * sum(sizes[:1])
                else []
            )
            updates_df = rows.withColumn("version", F.lit(latest.number + 1))
            combined_df = self._scan(latest.live[len(retained) :]).unionByName(
                updates_df
            )
            rows = (
                self._winners(combined_df) if retained else self._survivors(combined_df)
            )
        self._commit_after(
            latest, [*retained, self._write_after(latest, rows)], metadata
        )

    def _survivors(self, rows: DataFrame) -> DataFrame:
        return self._winners(rows).filter(f"NOT ({self.deleted_when})")

    def _winners(self, rows: DataFrame) -> DataFrame:
        output_cols = [name for name in rows.columns if name != "version"]
        order_cols = [*self.precedence, "version"]
        value_cols = [
            name for name in output_cols if name not in (*self.key, *order_cols)
        ]
        return (
            rows.groupBy(*self.key)
            .agg(F.expr(f"max(struct({', '.join(order_cols + value_cols)})) AS winner"))
            .selectExpr(
                *[
                    name if name in self.key else f"winner.{name}"
                    for name in output_cols
                ]
            )
        )
