"""Replace PII with realistic surrogates, consistently across a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SetupError
from holdfast.llm.columns import (
    ROW_KEY_COLUMNS,
    restore_columns,
    row_key,
    stash_columns,
)
from holdfast.llm.pii_entities import (
    DETECTORS,
    NAME_HINT_PATTERN,
    Mention,
    find_mentions,
)
from holdfast.llm.surrogates import (
    SurrogateGenerator,
    get_entity_shape,
    match_mention_format,
)
from holdfast.llm.tasks import Columns, map_batches, make_text_udf
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize

_ENTITY_SCHEMA = "entity binary, kind string, shape string"
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_REWRITTEN_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
)


def pseudonymise_pii(docs: DataFrame, key: bytes, max_attempts: int = 32) -> DataFrame:
    """Replace each PII entity in ``text`` with a surrogate and record the spans in ``pii_spans``.

    Detects street, e-mail, IP and hardware addresses; phone, card, account and social security
    numbers; credentials; and person names that have a title or a common given name, or appear in a
    self-introduction. A surrogate preserves the entity's type, format, script and gender, and
    cannot be traced back without ``key``.

    An entity maps to the same surrogate across documents and spellings, and a surname maps to the
    same surrogate alone as in the full name. Distinct entities get distinct surrogates that never
    collide with a real entity in the corpus, except that common given names are permuted among
    themselves. Raises ``SetupError`` if a format has so few unused values that collisions remain
    after ``max_attempts``.

    All rows are returned. Spans are character offsets into the new text. Null texts and texts
    without entities are unchanged. Ids may be null or duplicated.
    """
    if not key:
        raise ValueError("the key must not be empty")
    generator = SurrogateGenerator(key)

    def rewrite_texts(texts: pa.Array, retries: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row_index, text, mentions in _iter_texts_with_mentions(texts):
            row_retries = retries[row_index].as_py() or ()
            attempts = {
                (retry["entity"], retry["kind"]): retry["attempt"]
                for retry in row_retries
            }
            results[row_index] = _replace_mentions(text, mentions, generator, attempts)
        return pa.array(results, _REWRITTEN_ARROW_TYPE)

    df = stash_columns(docs, text=F.col("text"), **row_key())
    entities = materialize(_extract_entities(df, generator))
    retried = _resolve_collisions(
        entities.drop(*ROW_KEY_COLUMNS).distinct(), generator, max_attempts
    )
    # Only the few entities that needed a retry have to be joined back to their documents.
    retries = (
        lookup_join(entities, retried, ["entity", "kind"], "inner")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("entity", "kind", "attempt")).alias("retries"))
    )
    df = lookup_join(df, materialize(retries), ROW_KEY_COLUMNS)
    df = df.withColumn(
        "new", make_text_udf(rewrite_texts, _REWRITTEN_SCHEMA)("text", "retries")
    )
    return restore_columns(
        df, docs, text=F.coalesce("new.text", "text"), pii_spans=F.col("new.spans")
    )


def _iter_texts_with_mentions(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions). Detectors run only on texts matching their hint regex."""

    def match_hint(values: pa.Array, hint: str) -> np.ndarray:
        mask = pc.match_substring_regex(values, hint).fill_null(False)
        return mask.to_numpy(zero_copy_only=False)

    hints = [*(detector.hint for detector in DETECTORS), NAME_HINT_PATTERN]
    row_indices = np.flatnonzero(
        match_hint(texts, "|".join(f"(?:{hint})" for hint in hints))
    )
    candidate_texts = texts.take(row_indices)
    hint_matches = np.column_stack(
        [match_hint(candidate_texts, hint) for hint in hints]
    ).tolist()
    for row_index, text, flags in zip(
        row_indices.tolist(), candidate_texts.to_pylist(), hint_matches
    ):
        detectors = [detector for detector, flag in zip(DETECTORS, flags) if flag]
        if mentions := find_mentions(text, detectors, names=flags[-1]):
            yield row_index, text, mentions


def _extract_entities(df: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Return fingerprint, kind and shape of each document's entities needing a generated value."""

    def list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            entities = [
                (
                    row_index,
                    generator.fingerprint(kind, value),
                    kind,
                    get_entity_shape(kind, value),
                )
                for row_index, _, mentions in _iter_texts_with_mentions(batch["text"])
                for kind, value in sorted(
                    {(mention.kind, mention.value) for mention in mentions}
                )
                if not generator.listed_name(kind, value)
            ]
            if entities:
                row_indices, *columns = map(list, zip(*entities))
                yield *batch.select(ROW_KEY_COLUMNS).take(row_indices).columns, *columns

    schema = ", ".join([*(f"{name} long" for name in ROW_KEY_COLUMNS), _ENTITY_SCHEMA])
    return map_batches(df.select(*ROW_KEY_COLUMNS, "text"), list_entities, schema)


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, max_attempts: int
) -> DataFrame:
    """Return ``entity``, ``kind`` and the successful ``attempt`` for entities that needed a retry.

    Each round generates a candidate surrogate for every pending entity. A candidate is rejected if
    it collides with a real entity or an already assigned surrogate. If several entities generate
    the same unused value, it is assigned to the smallest (``entity``, ``kind``).
    """
    pending = materialize(entities)
    reserved = pending.selectExpr("entity AS claim")
    retried = pending.selectExpr("entity", "kind", "0 AS attempt").limit(0)
    entity_key = F.struct("entity", "kind")
    for attempt in range(max_attempts):
        candidates = materialize(
            _with_surrogate_fingerprints(pending, generator, attempt)
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("claim")
        # A reserved value has null key fields, which sort first, so it cannot be reassigned.
        collisions = by_surrogate.agg(
            F.min(entity_key).alias("winner"), F.count("*").alias("rivals")
        )
        candidates = lookup_join(
            candidates, materialize(collisions.filter("rivals > 1")), ["claim"]
        )
        is_accepted = F.col("rivals").isNull() | entity_key.eqNullSafe(F.col("winner"))
        if attempt:
            resolved = candidates.filter(is_accepted).select(
                "entity", "kind", F.lit(attempt)
            )
            retried = retried.union(resolved)
        pending = candidates.filter(~is_accepted)
        reserved = reserved.union(candidates.filter(is_accepted).select("claim"))
        if not pending.count():
            return retried
    raise SetupError(
        f"{pending.count()} entities have no surrogate after {max_attempts} attempts"
    )


def _with_surrogate_fingerprints(
    entities: DataFrame, generator: SurrogateGenerator, attempt: int
) -> DataFrame:
    """Add ``claim``, the fingerprint of each entity's candidate surrogate for this attempt."""

    def fingerprint_surrogates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = [
                generator.fingerprint(
                    kind, generator.invent(entity, kind, shape, attempt)
                )
                for entity, kind, shape in zip(*batch.to_pydict().values())
            ]
            yield *batch.columns, fingerprints

    entities = entities.select("entity", "kind", "shape")
    return map_batches(
        entities, fingerprint_surrogates, f"{_ENTITY_SCHEMA}, claim binary"
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    generator: SurrogateGenerator,
    attempts: dict[tuple[bytes, str], int],
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    position = 0
    offset_shift = 0
    for start, end, kind, value in mentions:
        entity = generator.fingerprint(kind, value)
        surrogate = generator.listed_name(kind, value) or generator.invent(
            entity, kind, get_entity_shape(kind, value), attempts.get((entity, kind), 0)
        )
        replacement = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[position:start], replacement]
        spans.append(
            (kind, start + offset_shift, start + offset_shift + len(replacement))
        )
        position = end
        offset_shift = offset_shift + len(replacement) - (end - start)
    return "".join([*parts, text[position:]]), spans
