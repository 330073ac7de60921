"""Score document quality by classifying each line as good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chain_crf import ChainCRF, fit_chain_crf
from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.line_features import FEATURES, extract_line_features
from holdfast.llm.tasks import to_list_array, make_text_udf
from holdfast.llm.texts import ranges, segment_offsets

_LINES_PER_CHAIN = 32
_PREDICTION_SCHEMA = "score double, lines array<struct<line: int, good: double>>"


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 64,
    penalty: float = 10.0,
) -> ChainCRF:
    """Train the line-level CRF on documents whose ``quality`` in ``labels`` is 0 or 1.

    Samples up to ``max_documents`` by id hash and uses at most the middle ``max_lines`` of each.
    Lines inherit their document's label. Training chains span document boundaries so that the
    model sees transitions between good and bad lines, and does not learn that adjacent lines
    always share a label.

    Null ids, other label values and ids with conflicting labels are ignored, and ids are
    deduplicated. With no training examples, the model predicts 0.5 for every line.
    """

    def sample_line_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        counts = np.minimum(lines.per_text, max_lines)
        indices = ranges(
            segment_offsets(lines.per_text) + (lines.per_text - counts) // 2, counts
        )
        return to_list_array(lines.features[indices].ravel(), counts * len(FEATURES))

    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"), F.xxhash64("doc_id").alias("draw"))
        .filter("label IN (0, 1)")
        .orderBy("draw")
        .limit(max_documents)
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "features", make_text_udf(sample_line_features, "array<float>")("text")
        )
    )
    examples = features_df.groupBy("draw", "label").agg(
        F.max("features").alias("features")
    )
    examples = examples.toArrow().sort_by("draw")

    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_counts = feature_lists.value_lengths().to_numpy() // len(FEATURES)
    chain_lengths = np.bincount(np.arange(len(features)) // _LINES_PER_CHAIN)
    return fit_chain_crf(
        features,
        np.repeat(examples["label"].to_numpy(), line_counts),
        chain_lengths,
        penalty,
    )


def score_quality(docs: DataFrame, model: ChainCRF) -> DataFrame:
    """Add ``score`` and ``line_quality``, computed from each row's full text without a shuffle.

    ``line_quality`` holds the position of each non-blank line and its probability of being good.
    ``score`` is the length-weighted mean of those probabilities: the expected fraction of good
    text. It is 0 for null or blank text. Ids are unused, so null or duplicate ids have no effect.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = model.marginals(lines.features, lines.per_text)
        doc_indices = np.repeat(np.arange(len(texts)), lines.per_text)
        doc_lengths = np.bincount(doc_indices, lines.lengths, len(texts))
        scores = np.bincount(
            doc_indices, good_probs * lines.lengths, len(texts)
        ) / np.maximum(doc_lengths, 1)
        line_predictions = pa.record_batch(
            {"line": lines.positions, "good": good_probs}
        ).to_struct_array()
        fields = {
            "score": scores,
            "lines": to_list_array(line_predictions, lines.per_text),
        }
        return pa.record_batch(fields).to_struct_array()

    scored_df = stash_columns(
        docs, judged=make_text_udf(predict_batch, _PREDICTION_SCHEMA)("text")
    )
    return restore_columns(
        scored_df, docs, score=F.col("judged.score"), line_quality=F.col("judged.lines")
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCRF, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows whose :func:`score_quality` score is at least ``min_score``."""
    scored_df = score_quality(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(scored_df.filter(F.col("score") >= min_score), docs)
