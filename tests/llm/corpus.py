"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    "É    \0 😀\n",
    "x" * 300_000,
]

# Column names that collide with the operators' internal columns or need quoting in SQL.
CONFLICTING_COLUMNS = (
    "key_id",
    "count",
    "_salt",
    "_carried_0",
    "covered",
    "matches",
    "rank",
    "a.b c",
)

_SYLLABLES = "an be co di el fa gu ho in jo ka lu mé no or pa".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, lines: int = 5, words: int = 20) -> str:
    return "\n".join(
        " ".join(random_words(rng, words)).capitalize() + "." for _ in range(lines)
    )


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows_with_defaults)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def get_conflicting_column_values(rows) -> set[tuple]:
    return {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows}
