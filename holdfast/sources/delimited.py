"""Load delimited files into typed tables and quarantine malformed lines.

Spark's CSV reader binds a declared schema by position and applies one header to a whole folder.
Column order varies between exports, so the files are read as plain text and each line is joined
to the column layout from its own file's header. Large files are split across tasks like any other
text input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from holdfast import schemas
from holdfast.errors import SetupError, MalformedValueError
from holdfast.functions.text import parse_value, missing_to_null, split_fields
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import repartition_small_scan
from holdfast.sources import folders
from holdfast.sources.results import read_table_or_empty
from holdfast.workspace import materialize


@dataclass(frozen=True)
class FileFormat:
    """A delimited file format: its separator and the columns required in its header.

    ``date_formats`` and ``decimal_mark`` extend the standard value formats. ``other_names`` maps
    aliases to declared columns; an alias applies only if the header lacks the declared name.
    """

    separator: str
    schema: StructType
    date_formats: Sequence[str] = ()
    decimal_mark: str = "."
    other_names: Mapping[str, str] = field(default_factory=dict)


SALES_FILES = FileFormat(";", schemas.SALES_LINES)
RATING_FILES = FileFormat(",", schemas.RATINGS)

REJECTION_COLUMNS = ("line_text", "reason", "bad_column")
# Matches rows that parsed successfully, either in the initial load or during recovery.
IS_TYPED = "status IN ('accepted', 'recovered')"

# Broadcast threshold on the measured size of per-file metadata tables, about a million files. It
# is set high because the alternative is to shuffle all the raw text.
FILE_TABLE_BYTES = 256 * 1024 * 1024


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or its first data file has a ``.parquet`` extension."""
    file_name = folders.find_first_data_file(spark, path)
    if file_name is None:
        raise SetupError(f"there are no files at {path}")
    return file_name.endswith(".parquet") or path.rstrip("/").endswith(".parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files or a Parquet archive, with their source file and ``is_header``."""
    if is_parquet(spark, path):
        return archived_lines(spark.read.parquet(path))
    return mark_headers(
        with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def archived_lines(archive: DataFrame) -> DataFrame:
    """Return the text lines from an archive table that stores files as numbered lines."""
    archive = schemas.enforce_schema(archive, schemas.FILE_ARCHIVE, "file archive")
    return repartition_small_scan(archive, "file_name", "line_no").selectExpr(
        "file_name AS file_id", "file_name", "line_no = 1 AS is_header", "line_text"
    )


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the source file and a first-block flag to a batch or streaming text source."""
    return text.selectExpr(
        "_metadata.file_path AS file_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start = 0 AS in_first_block",
        "value AS line_text",
    )


def mark_headers(text: DataFrame) -> DataFrame:
    """Flag the first line of each file in the output of :func:`with_file_metadata`.

    Row IDs preserve line order within a scan but are not stable across scans. One scan therefore
    finds each header and counts its occurrences, and the caller's scan filters out all lines equal
    to it. Since the header is not yet known, the first scan counts every line without a digit;
    such lines are rare. An extra scan is needed only if a header contains a digit.
    """
    lines = text.withColumn("line_hash", F.xxhash64("line_text"))
    line = F.col("line_text")
    headers = _extract_file_headers(lines, F.when(~line.rlike("[0-9]"), line))
    if headers.filter("header IS NULL").count():
        candidates = _join_file_metadata(
            lines, headers.select("file_id", "header_hash")
        )
        headers = _extract_file_headers(
            candidates.filter("line_hash = header_hash"), line
        )
    header_lines = (
        headers.withColumn("start", F.expr("explode(sequence(1, copies, 1000))"))
        .withColumn(
            "copy", F.expr("explode(sequence(start, least(start + 999, copies)))")
        )
        .selectExpr(
            "file_id", "file_name", "header AS line_text", "copy = 1 AS is_header"
        )
    )
    body = _join_file_metadata(text, headers.select("file_id", "header")).filter(
        "line_text != header"
    )
    return header_lines.union(
        body.select("file_id", "file_name", "line_text", F.lit(False))
    )


def _join_file_metadata(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(lines, files, ["file_id"], broadcast_bytes=FILE_TABLE_BYTES)


def _extract_file_headers(lines: DataFrame, candidate_text: Column) -> DataFrame:
    """Return each file's header hash, plus its text and count if ``candidate_text`` is non-null."""
    line_counts = (
        lines.withColumn(
            "place", F.expr("IF(in_first_block, monotonically_increasing_id(), NULL)")
        )
        .groupBy("file_id", "file_name", candidate_text.alias("header"))
        .agg(
            F.expr("min(place) AS place"),
            F.expr("min_by(line_hash, place) AS header_hash"),
            F.expr("count(*) AS copies"),
        )
    )
    first_line = F.min_by(F.struct(*line_counts.columns), "place").alias("first")
    return materialize(line_counts.groupBy("file_id").agg(first_line).select("first.*"))


def parse_lines(text_lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse each non-empty data line into typed columns, or record why it was rejected.

    ``status`` is ``accepted`` or ``quarantined``. A quarantined line retains its raw text and
    header, and gets the first ``reason`` that applies:

    * ``bad_header``: its file has no header containing each declared column exactly once;
    * ``bad_shape``: its quoting is malformed, or its field count differs from the header's;
    * ``bad_value``: the value of ``bad_column`` cannot be parsed as that column's type.
    """
    body = text_lines.filter("NOT is_header AND line_text != ''")
    headers = text_lines.filter("is_header").selectExpr(
        "file_id", "line_text AS header_text"
    )
    layouts = materialize(_with_column_indexes(headers, file_format))
    return _parse_fields(_join_file_metadata(body, layouts), file_format)


def reparse_quarantined_lines(
    quarantined: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Reparse quarantined lines as in :func:`parse_lines`, using each line's stored header.

    Lines that now parse get the status ``recovered`` and retain their raw text.
    """
    lines = quarantined.select("file_name", "line_text", "header_text")
    return _parse_fields(
        _with_column_indexes(lines, file_format), file_format, again=True
    )


def _parse_fields(
    lines: DataFrame, file_format: FileFormat, again: bool = False
) -> DataFrame:
    names = file_format.schema.names
    parse_options = (file_format.date_formats, file_format.decimal_mark)
    split_df = lines.withColumn(
        "fields", split_fields(F.col("line_text"), file_format.separator)
    )
    raw_df = split_df.withColumns(
        {
            f"{name}_text": missing_to_null(F.get("fields", F.col(f"{name}_index")))
            for name in names
        }
    )
    typed_df = raw_df.withColumns(
        {
            column.name: parse_value(
                F.col(f"{column.name}_text"), column.dataType, *parse_options
            )
            for column in file_format.schema
        }
    )
    validated_df = typed_df.withColumn(
        "unfit", _first_invalid_column(names)
    ).withColumn(
        "reason",
        F.expr("""CASE WHEN field_count IS NULL THEN 'bad_header'
                    WHEN fields IS NULL OR size(fields) != field_count THEN 'bad_shape'
                    WHEN unfit IS NOT NULL THEN 'bad_value' END"""),
    )
    status = "recovered" if again else "accepted"
    return validated_df.selectExpr(
        "file_name",
        *[f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in names],
        "line_text" if again else "IF(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
        "IF(reason = 'bad_value', unfit, NULL) AS bad_column",
        "IF(reason IS NULL, NULL, header_text) AS header_text",
        f"IF(reason IS NULL, '{status}', 'quarantined') AS status",
    )


def _with_column_indexes(rows: DataFrame, file_format: FileFormat) -> DataFrame:
    """Add each column's index in ``header_text``, and ``field_count`` if the header is valid."""
    names = file_format.schema.names
    rows = rows.withColumn(
        "header", split_fields(F.col("header_text"), file_format.separator)
    )
    for alias, name in file_format.other_names.items():
        rows = rows.withColumn(
            "header", _rename_header_column(F.col("header"), alias, name)
        )
    is_valid_header = " AND ".join(
        f"size(array_remove(header, '{name}')) = size(header) - 1" for name in names
    )
    return rows.selectExpr(
        "* EXCEPT (header)",
        f"IF({is_valid_header}, size(header), NULL) AS field_count",
        *[
            f"int(array_position(header, '{name}')) - 1 AS {name}_index"
            for name in names
        ],
    )


def _rename_header_column(header: Column, alias: str, name: str) -> Column:
    renamed = F.transform(header, lambda x: F.when(x == alias, name).otherwise(x))
    return F.when(F.array_contains(header, name), header).otherwise(renamed)


def _first_invalid_column(names: list[str]) -> Column:
    cases = [
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name}'"
        for name in names
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def describe_rejection(line: Row) -> str:
    """Format a quarantined line for an error message."""
    return f"{line.file_name} has {line.reason} at {line.line_text[:200]!r}"


def require_parsable_column(parsed_df: DataFrame, column: str) -> DataFrame:
    """Return the parsed lines, raising if any was rejected for an invalid value in ``column``."""
    parsed_df = materialize(parsed_df)
    bad_row = parsed_df.filter(F.col("bad_column") == column).first()
    if bad_row:
        raise MalformedValueError(
            f"unreadable {column} in {bad_row.file_name}: {bad_row.line_text!r}"
        )
    return parsed_df


@dataclass(frozen=True)
class LoadedFiles:
    """A typed table and its quarantine, stored in one folder partitioned by ``status``.

    A single write populates both, so each line is parsed once and the two stay consistent.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat

    def replace(self, parsed_df: DataFrame) -> None:
        """Overwrite the previous load with the output of :func:`parse_lines`.

        Raises if the folder contains unrelated data, or if a load with only rejected lines would
        overwrite one that has valid lines.
        """
        existing_names = folders.list_names(self.spark, self.path)
        for name in existing_names:
            if not name.startswith(("status=", "_", ".")):
                raise SetupError(
                    f"{self.path} holds {name}, which is not part of an earlier load"
                )
        had_valid = {"status=accepted", "status=recovered"}.intersection(existing_names)
        if (
            had_valid
            and parsed_df.filter(IS_TYPED).isEmpty()
            and (bad_row := parsed_df.first())
        ):
            raise MalformedValueError(
                f"no line can be read, so {self.path} is kept; {describe_rejection(bad_row)}"
            )
        parsed_df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite", partitionBy="status"
        )

    def lines(self) -> DataFrame:
        """Return all lines regardless of status, with the columns of :func:`parse_lines`."""
        metadata_cols = ("file_name", *REJECTION_COLUMNS, "header_text", "status")
        schema = StructType(
            [
                *self.file_format.schema,
                *[StructField(n, StringType()) for n in metadata_cols],
            ]
        )
        return read_table_or_empty(self.spark, self.path, schema)

    def accepted(self) -> DataFrame:
        """Return the accepted and recovered rows with their typed columns."""
        names = self.file_format.schema.names
        return self.lines().filter(IS_TYPED).select("file_name", *names)

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return (
            self.lines()
            .filter("status = 'quarantined'")
            .select("file_name", *REJECTION_COLUMNS)
        )


def load_files(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat,
    strict_column: str | None = None,
) -> LoadedFiles:
    """Load the files at ``source`` into a table at ``output``, overwriting any previous load.

    If ``strict_column`` is set, an unparsable value in that column fails the load before the
    existing table is modified.
    """
    parsed_df = parse_lines(read_text_lines(spark, source), file_format)
    if strict_column:
        parsed_df = require_parsable_column(parsed_df, strict_column)
    loaded = LoadedFiles(spark, output, file_format)
    loaded.replace(parsed_df)
    return loaded
