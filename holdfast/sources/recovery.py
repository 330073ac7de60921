"""Recover quarantined lines that use alternative value formats or column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SetupError
from holdfast.sources import folders
from holdfast.sources.delimited import (
    FileFormat,
    LoadedFiles,
    reparse_quarantined_lines,
)


def recover_quarantined_lines(
    loaded: LoadedFiles, lenient_format: FileFormat
) -> DataFrame:
    """Move quarantined lines that parse under a more lenient format into the typed table.

    Returns every line the load rejected, with typed values for those now ``recovered``. Only the
    rejected lines are read and written, and the source files are not needed. Results go to a
    write-ahead log first, so if a run is interrupted while applying them, the next completes it.
    """
    spark = loaded.spark
    wal_path = folders.join(loaded.path, "_recovery")
    if not folders.exists(spark, loaded.path):
        raise SetupError(f"there is no loaded table at {loaded.path}")

    def apply_wal_entry(entry_id: int) -> DataFrame:
        result_df = spark.read.parquet(folders.join(wal_path, f"outcome-{entry_id}"))
        for status in ("recovered", "quarantined"):
            status_df = result_df.filter(F.col("status") == status).drop("status")
            status_df.write.parquet(
                folders.join(loaded.path, f"status={status}"), mode="overwrite"
            )
        folders.touch(spark, folders.join(wal_path, f"applied-{entry_id}"))
        return result_df

    wal_names = folders.list_names(spark, wal_path)
    entry_id = sum(name.startswith("written-") for name in wal_names)
    if entry_id and f"applied-{entry_id - 1}" not in wal_names:
        apply_wal_entry(entry_id - 1)

    lines = loaded.lines()
    reparsed_df = reparse_quarantined_lines(
        lines.filter("status = 'quarantined'"), lenient_format
    )
    result_df = reparsed_df.unionByName(lines.filter("status = 'recovered'"))
    result_df.write.parquet(
        folders.join(wal_path, f"outcome-{entry_id}"), mode="overwrite"
    )
    folders.touch(spark, folders.join(wal_path, f"written-{entry_id}"))
    return apply_wal_entry(entry_id).selectExpr(
        "file_name",
        "line_text",
        "status = 'recovered' AS recovered",
        *lenient_format.schema.names,
    )
