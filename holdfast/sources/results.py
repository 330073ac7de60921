"""Read and write result tables."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.concurrency import map_concurrently
from holdfast.operators.reshape import union_tables
from holdfast.sources import folders
from holdfast.workspace import new_scratch_path

# Formats that embed the schema in their data files, even for empty tables.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
# Sidecar schema file, written for all other formats and for partitioned tables.
_SCHEMA_FILE = "_schema.json"

# Reader and writer options that let values round-trip through text formats.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a library-managed Parquet table, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


@dataclass(frozen=True)
class ResultsFolder:
    """A folder with one subfolder per result table, created on the first write."""

    path: str
    file_format: str = "parquet"

    def locate(self, name: str) -> str:
        """Return the path of the named table or model."""
        return folders.join(self.path, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite only the named table and return it as read back from storage."""
        options = _FORMAT_OPTIONS.get(self.file_format, {})
        df.write.options(partitionOverwriteMode="static", **options).save(
            self.locate(name), self.file_format, "overwrite", list(partition_by)
        )
        if partition_by or self.file_format not in _SELF_DESCRIBING_FORMATS:
            schema_file = folders.join(self.locate(name), _SCHEMA_FILE)
            folders.write_text(df.sparkSession, schema_file, df.schema.json())
        return self.read(df.sparkSession, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table using its stored schema. CSV headers must match that schema."""
        reader = spark.read.format(self.file_format)
        reader = reader.options(**_FORMAT_OPTIONS.get(self.file_format, {}))
        schema_json = folders.read_text(
            spark, folders.join(self.locate(name), _SCHEMA_FILE)
        )
        if schema_json is None:
            return reader.load(self.locate(name))
        schema = StructType.fromJson(json.loads(schema_json))
        return reader.schema(schema).load(self.locate(name)).select(*schema.names)

    def write_all(
        self, spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite tables concurrently, and return them as read back from storage."""
        tables = map_concurrently(
            spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, tables))


def resolve_results_folder(
    spark: SparkSession, path: str | None, file_format: str = "parquet"
) -> ResultsFolder:
    """Return the results folder at ``path``, defaulting to a new path in shared scratch space."""
    return ResultsFolder(path or new_scratch_path(spark, "results"), file_format)


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    return union_tables(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
