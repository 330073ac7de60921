"""Quality rules with adaptive thresholds per language and source.

A fixed threshold on word length or symbols only suits one language and one kind of text. Instead,
each measure's quartiles are estimated from a sketch per language and source, and a document fails
if it is an extreme outlier. Unlike a percentile cutoff, this removes nothing from a clean source.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import group_key, restore_columns, stash_columns
from holdfast.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    sketch_values,
)
from holdfast.llm.tasks import make_text_udf
from holdfast.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    TextBlock,
    flag_duplicates,
    segment_sums,
    window_hashes,
)
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
# Characters that are typical of markup and spam.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityMeasure:
    """A ratio of two :data:`COUNT_COLUMNS`, with an upper and optionally a lower threshold.

    ``least_spread`` is a floor on the interquartile range (IQR), needed for example when a
    measure is zero in most documents.
    """

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return F.try_divide(self.count, self.per)


MEASURES = (
    QualityMeasure("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    QualityMeasure("symbols", "n_symbols", "n_words", 0.04),
    QualityMeasure("capitals", "n_capitals", "word_chars", 0.08),
    QualityMeasure("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualityMeasure("repeated_words", "n_repeat_words", "n_words", 0.14),
)


@dataclass(frozen=True)
class QualityRules:
    """Two fixed rules, plus adaptive thresholds ``fence`` IQRs beyond each measure's quartiles.

    Thresholds are computed only from documents that pass the fixed rules. A source with fewer than
    ``min_documents`` of them in a language falls back to the language-level thresholds, and a
    language with too few falls back to the corpus-level ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    measures: tuple[QualityMeasure, ...] = MEASURES
    fence: float = 3.0
    min_documents: int = 50

    @property
    def base_failed(self) -> Column:
        """Whether a document is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNT_COLUMNS`, computed on the full text; all are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier one. ``n_repeat_words`` counts
    the words covered by any word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = stash_columns(docs, counts=make_text_udf(_count_text, schema)("text"))
    return restore_columns(
        counts_df, docs, **{name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )


def sketch_measures(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``measure``. Batch results can be unioned."""
    values = [measure.value.alias(measure.name) for measure in rules.measures]
    valid_df = counts_df.filter(~rules.base_failed).select("lang", "source", *values)
    values = valid_df.unpivot(["lang", "source"], None, "measure", "value")
    return sketch_values(values, ["lang", "source", "measure"])


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a map from measure to ``low`` and ``high`` for each ``scope`` with enough documents."""
    scopes = _scope_keys()
    keys = ["scope", "measure"]
    scoped_df = sketches.withColumn("scope", F.explode(F.array(*scopes.values())))
    quartiles = estimate_quantiles(
        merge_sketches(scoped_df, keys), keys, lower=0.25, upper=0.75
    )
    thresholds = F.lit(None)
    for measure in rules.measures:
        margin = rules.fence * F.greatest(
            F.expr("upper - lower"), F.lit(measure.least_spread)
        )
        low = F.col("lower") - margin if measure.has_lower_limit else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (F.col("upper") + margin).alias("high"))
        thresholds = F.when(F.col("measure") == measure.name, bounds).otherwise(
            thresholds
        )
    is_eligible = (F.col("count") >= rules.min_documents) | (
        F.col("scope") == scopes["corpus"]
    )
    by_measure = F.map_from_entries(F.collect_list(F.struct("measure", thresholds)))
    return (
        quartiles.filter(is_eligible).groupBy("scope").agg(by_measure.alias("limits"))
    )


def apply_thresholds(
    counts_df: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``failed_measures`` and the threshold scope, ``limits_of``.

    Thresholds are inclusive. If none are available, only the fixed rules apply.
    """
    thresholds = materialize(thresholds)
    scopes = _scope_keys()
    df = stash_columns(
        counts_df, **{name: F.col(name) for name in COUNT_COLUMNS}, **scopes
    )
    for scope in scopes:
        df = lookup_join(df, thresholds.toDF(scope, f"{scope}_limits"), [scope])
    threshold_cols = {scope: F.col(f"{scope}_limits") for scope in scopes}
    effective_thresholds = F.coalesce(*threshold_cols.values())

    def flag_failure(measure: QualityMeasure) -> Column:
        bounds = effective_thresholds[measure.name]
        return F.when(
            ~measure.value.between(bounds["low"], bounds["high"]), measure.name
        )

    failed_measures = F.array_compact(F.array(*map(flag_failure, rules.measures)))
    return restore_columns(
        df,
        counts_df,
        base_failed=rules.base_failed,
        kept=~rules.base_failed & (F.size(failed_measures) == 0),
        failed_measures=failed_measures,
        limits_of=F.coalesce(
            *[F.when(col.isNotNull(), name) for name, col in threshold_cols.items()]
        ),
    )


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the text counts and the rule results for every row.

    Text is read once and never shuffled. A null language or source forms its own group, null or
    empty text fails the fixed rules, and duplicate rows are all counted.
    """
    counts_df = materialize(
        add_text_counts(docs).select("doc_id", "lang", "source", *COUNT_COLUMNS)
    )
    return apply_thresholds(
        counts_df,
        compute_adaptive_thresholds(sketch_measures(counts_df, rules), rules),
        rules,
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality_rules`, unchanged.

    Text counts are computed twice, which is cheaper than shuffling the text to join the results.
    """
    df = stash_columns(
        docs, **{name: F.col(name) for name in ("text", "lang", "source")}
    )
    counts_df = add_text_counts(df)
    thresholds = compute_adaptive_thresholds(sketch_measures(counts_df, rules), rules)
    return restore_columns(
        apply_thresholds(counts_df, thresholds, rules).filter("kept"), docs
    )


def _scope_keys() -> dict[str, Column]:
    """Return the grouping key for each scope, most specific first."""
    return {
        "source": group_key("lang", "source"),
        "language": group_key("lang"),
        "corpus": F.lit("[]"),
    }


def _count_text(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    words, lines = block.words, block.lines
    byte_classes = (UTF8_CONTINUATION_BYTES, _SYMBOLS, string.ascii_uppercase.encode())
    continuations, symbols, capitals = block.count_bytes(
        block.bounds[:-1], byte_classes
    )

    has_words = block.words_per_line > 0
    _, is_duplicate = flag_duplicates(block.hashes(lines), lines.owners)

    last_offset = _REPEAT_WINDOW - 1
    window_starts = np.flatnonzero(
        words.owners[last_offset:] == words.owners[:-last_offset]
    )
    hashes = window_hashes(block.hashes(words), _REPEAT_WINDOW)
    repeat_starts = window_starts[
        flag_duplicates(hashes[window_starts], words.owners[window_starts])[0]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True

    counts = (
        words.counts,
        segment_sums(words.ends - words.starts, words.counts) - continuations,
        symbols,
        segment_sums(is_duplicate & has_words, lines.counts),
        segment_sums(is_repeated, words.counts),
        segment_sums(has_words, lines.counts),
        capitals,
    )
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)
