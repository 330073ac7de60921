"""Upsample and downsample documents to match the configured source weights."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.constants import typed_literal, create_literal_df
from holdfast.llm.columns import (
    ROW_KEY_COLUMNS,
    group_key,
    restore_columns,
    row_key,
    stash_columns,
)
from holdfast.llm.entropy_balancing import compute_balanced_rates
from holdfast.llm.tasks import Columns, map_groups, make_text_udf
from holdfast.llm.texts import TextBlock
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import in_order
from holdfast.workspace import materialize

_SOURCES_PER_TASK = 100_000
_DOCUMENTS_PER_BUCKET = 128


@dataclass(frozen=True)
class Recipe:
    """Target composition of the mixed corpus, measured in words.

    ``weights`` maps sources to weights; omitted sources get 0. A list of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``total_share`` times the corpus word count. Each document is sampled at most ``max_copies``
    times, and a source's shortfall is redistributed to the other sources by weight.

    Reweighting sources would shift the distribution of the ``stratify_by`` column, if set.
    Sampling rates are adjusted to compensate, and a smaller ``slack`` balances more strictly.
    Nulls and values outside the ``max_strata`` largest are balanced as a single stratum.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    stratify_by: str | None = "lang"
    max_strata: int = 63
    slack: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) < 0 or not 0 < sum(weights) < math.inf:
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if min(self.total_share, self.max_copies, self.slack) <= 0:
            raise ValueError("total_share, max_copies and slack must be positive")


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return each row's ``size`` in words, sampling ``rate`` and number of ``copies`` in the mix.

    The result also includes ``doc_id``, ``source``, ``source_size`` and the source's ``target``.
    A null source is treated as a regular source. Null texts and texts with no words have size 0
    and get no copies. Rows with the same id, text, source and stratum are all counted and get the
    same number of copies. The result is independent of row order and partitioning.
    """
    plan = _build_plan(docs, config).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "count"))
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return each row unchanged, repeated the number of times given by :func:`plan_mix`."""
    sampled = materialize(
        _build_plan(docs, config)
        .filter("copies > 0")
        .select(*ROW_KEY_COLUMNS, "copies")
    )
    rows = lookup_join(
        stash_columns(docs, **_sampling_unit_key(config)),
        sampled,
        ROW_KEY_COLUMNS,
        "inner",
    )
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return restore_columns(rows, docs)


def stochastic_round_rates(
    rates: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Randomly round each rate up or down, approximately preserving the sum of rate times size.

    Inputs should be sorted by descending size: rounding error carries over to the smaller
    documents, and a random draw is overridden if they could not compensate for it.
    """
    copies = np.floor(rates)
    fractions = rates - copies
    sizes = np.where(fractions > 0, sizes, 0)
    budget = expected = float(fractions @ sizes)
    remaining_size = int(sizes.sum())
    for index in np.flatnonzero(sizes).tolist():
        size = sizes.item(index)
        fraction = fractions.item(index)
        round_up = draws.item(index) < fraction + (budget - expected) / remaining_size
        remaining_size = remaining_size - size
        expected = expected - fraction * size
        overshoot = max(0, size - budget)
        shortfall = max(0, budget - remaining_size)
        if overshoot < shortfall or (overshoot == shortfall and round_up):
            copies[index] += 1
            budget -= size
    return copies.astype(np.int32)


def _stratum(config: Recipe) -> Column:
    return (F.col(config.stratify_by) if config.stratify_by else F.lit(None)).cast(
        "string"
    )


def _sampling_unit_key(config: Recipe) -> dict[str, Column]:
    return row_key(group_key(F.col("source").cast("string"), _stratum(config)))


def _build_plan(docs: DataFrame, config: Recipe) -> DataFrame:
    """Build the sampling plan in one text scan, with one row per group of ``count`` duplicates."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(TextBlock(texts).words.counts)

    doc_sizes = docs.select(
        *[column.alias(name) for name, column in _sampling_unit_key(config).items()],
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _stratum(config).alias("stratum"),
        make_text_udf(count_words, "long")("text").alias("size"),
    )
    units = materialize(doc_sizes.groupBy(doc_sizes.columns).count())
    word_count = F.sum(F.col("size") * F.col("count")).alias("words")
    cells = materialize(
        units.groupBy("source", "stratum").agg(word_count, F.count("*").alias("units"))
    )

    stratum_totals = (
        cells.filter("stratum IS NOT NULL")
        .groupBy("stratum")
        .agg(F.sum("words").alias("words"))
    )
    top_strata = dict(
        stratum_totals.orderBy(F.desc("words"), "stratum")
        .limit(config.max_strata)
        .collect()
    )
    position = F.array_position(
        typed_literal(list(top_strata), "array<string>"), F.col("stratum")
    )
    stratum_index = F.coalesce(position.cast("int"), F.lit(0))

    sources = _with_weights(
        _aggregate_by_source(cells, stratum_index, len(top_strata) + 1), config.weights
    )
    num_cells, corpus_words = cells.selectExpr(
        "count(*)", "coalesce(sum(words), 0)"
    ).first()
    sources = materialize(sources.repartition(1 + num_cells // _SOURCES_PER_TASK))
    target, total = _allocate_targets(
        sources, config.total_share * corpus_words, config.max_copies
    )
    sources = sources.withColumn("target", target)

    stratum_words = np.array(
        [corpus_words - sum(top_strata.values()), *top_strata.values()]
    )
    stratum_targets = total * stratum_words / max(corpus_words, 1)
    rates = compute_balanced_rates(
        sources, stratum_targets, config.max_copies, config.slack
    )
    source_rates = sources.select("source_key", "source_size", "units", "target")
    source_rates = lookup_join(source_rates, materialize(rates), ["source_key"])
    units = lookup_join(
        units.withColumn("source_key", group_key("source")),
        source_rates,
        ["source_key"],
    )
    return _with_copies(
        units.withColumn("rate", F.col("rates")[stratum_index]), config.seed
    )


def _aggregate_by_source(
    cells: DataFrame, stratum_index: Column, num_strata: int
) -> DataFrame:
    """Return one row per source, with its per-stratum word counts in ``words``."""
    word_counts_sql = ", ".join(
        f"double(sum(if(number = {index}, words, 0)))" for index in range(num_strata)
    )
    by_source = cells.withColumn("number", stratum_index).groupBy("source")
    return by_source.agg(
        group_key("source").alias("source_key"),
        F.sum("words").alias("source_size"),
        F.sum("units").alias("units"),
        F.expr(f"array({word_counts_sql}) AS words"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        weights_df = weights_df.select(
            group_key("source").alias("source_key"), "weight"
        )
        return lookup_join(sources, weights_df, ["source_key"]).fillna(0, "weight")
    ranked = in_order(sources, [F.asc_nulls_last("source")]).running_totals(
        rank=F.lit(1)
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", typed_literal(list(weights), "array<double>")[weight_index]
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> tuple[Column, float]:
    """Return the per-source word targets and their sum.

    Uses water-filling: the words per unit of weight increase until no more sources hit their
    limit. The sum is less than ``budget`` only if every weighted source is capped.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return F.least(weight * words_per_weight, limit), capped_words or 0.0
        if (budget - capped_words) / uncapped_weight <= words_per_weight:
            return F.least(weight * words_per_weight, limit), budget
        words_per_weight = (budget - capped_words) / uncapped_weight


def _with_copies(units: DataFrame, seed: int) -> DataFrame:
    """Round rates to ``copies`` in small per-source buckets to avoid sorting a large source."""
    passthrough_schema = units.select(
        *ROW_KEY_COLUMNS,
        "doc_id",
        "source",
        "size",
        "count",
        "source_size",
        "target",
        "rate",
    ).schema
    passthrough_columns = passthrough_schema.fieldNames()

    def round_buckets(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        rates, words, draws = (
            batch[name].to_numpy() for name in ("rate", "words", "draw")
        )
        rates = np.where(words > 0, rates, 0)
        copies = [
            stochastic_round_rates(rates[a:b], words[a:b], draws[a:b])
            for a, b in pairwise(bounds)
        ]
        return *batch.select(passthrough_columns).columns, np.concatenate(copies)

    row_hash = F.xxhash64(F.lit(seed), *ROW_KEY_COLUMNS)
    num_buckets = F.ceil(F.col("units") / _DOCUMENTS_PER_BUCKET)
    units = units.select(
        *passthrough_columns,
        (F.col("size") * F.col("count")).alias("words"),
        (F.shiftrightunsigned(row_hash, 11) / 2.0**53).alias("draw"),
        F.xxhash64("source_key", F.pmod(row_hash, num_buckets)).alias("bucket"),
    )
    schema = f"{passthrough_schema.toNullable().toDDL()}, copies int"
    return map_groups(
        units, "bucket", round_buckets, schema, [F.desc("words"), *ROW_KEY_COLUMNS]
    )
