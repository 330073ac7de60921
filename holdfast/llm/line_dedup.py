"""Corpus-wide deduplication of multi-line passages in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import (
    ROW_KEY_COLUMNS,
    evaluate_once,
    restore_columns,
    row_key,
    stash_columns,
)
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize

_WINDOW_KEY = ["window_hash", "line_hash"]
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines of ``text`` that belong to a duplicate window.

    A window is ``window_lines`` consecutive lines, ignoring blank ones, compared by exact match.
    The first occurrence in the corpus, by ``doc_id`` and position, is treated as the original.
    Each later occurrence, even within the same document, is removed from its first line through
    its last. ``removed_lines`` lists the zero-based positions of the removed lines.

    No rows are dropped. Null text stays null, text with too few lines is unchanged, and fully
    duplicated text becomes empty. Null ids sort last, different texts with the same id are ordered
    by hash, and rows with the same id and text count as a single occurrence.

    Only hashes are shuffled to find duplicates, and frequent windows are aggregated map-side
    before the shuffle.
    """
    if window_lines < 1:
        raise ValueError(f"a window needs at least one line, not {window_lines}")
    keyed_df = stash_columns(docs, text=F.col("text"), **row_key())
    windows = materialize(
        keyed_df.select(
            *ROW_KEY_COLUMNS, F.inline(_hash_line_windows(F.col("text"), window_lines))
        )
    )
    keyed_df = lookup_join(
        keyed_df, materialize(_find_duplicate_line_positions(windows)), ROW_KEY_COLUMNS
    )
    text = F.col("text")
    duplicate_positions = F.col("covered")
    return restore_columns(
        keyed_df,
        docs,
        text=F.when(duplicate_positions.isNull(), text).otherwise(
            _remove_lines(text, duplicate_positions)
        ),
        removed_lines=F.coalesce(duplicate_positions, F.array().cast("array<int>")),
    )


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(_NON_WHITESPACE_PATTERN)


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each sliding window's 128-bit key and its first and last line positions."""

    def hash_line(line: Column, position: Column) -> Column:
        hashed_line = F.struct(
            position.alias("position"), F.xxhash64(line).alias("hash")
        )
        return F.when(has_word(line), hashed_line)

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, start_index: Column) -> Column:
            window = [lines[start_index + offset] for offset in range(window_lines)]
            return F.struct(
                F.xxhash64(*[line["hash"] for line in window]).alias("window_hash"),
                first_line["hash"].alias("line_hash"),
                first_line["position"].alias("first_line"),
                window[-1]["position"].alias("last_line"),
            )

        first_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - (window_lines - 1), F.lit(0))
        )
        return F.transform(first_lines, hash_window)

    return evaluate_once(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)), build_windows
    )


def _find_duplicate_line_positions(windows: DataFrame) -> DataFrame:
    """Return the sorted, distinct line positions in each affected document's duplicate windows."""
    location = F.struct(*ROW_KEY_COLUMNS, "first_line")
    window_counts = windows.groupBy(_WINDOW_KEY).agg(
        F.min(location).alias("earliest"), F.count("*").alias("occurrences")
    )
    duplicate_keys = materialize(
        window_counts.filter("occurrences > 1").drop("occurrences")
    )
    duplicates = lookup_join(windows, duplicate_keys, _WINDOW_KEY, "inner").filter(
        location != F.col("earliest")
    )
    positions = duplicates.select(
        *ROW_KEY_COLUMNS, F.explode(F.sequence("first_line", "last_line")).alias("at")
    )
    return positions.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("at")).alias("covered")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)
