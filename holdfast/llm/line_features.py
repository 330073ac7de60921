"""Language-independent feature extraction for lines of text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    TextBlock,
    flag_duplicates,
    segment_sums,
    segment_offsets,
    window_hashes,
)

# Each class yields one feature: the fraction of a line's bytes that belong to it.
_BYTE_CLASSES = {
    "non_ascii": UTF8_CONTINUATION_BYTES,
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+=@^_`~",
    "markup": b"<>[]{}/\\|",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "unlettered_words",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
)
FEATURES = (
    "log_words",
    "log_word_length",
    "starts_with_capital",
    "ends_sentence",
    "repeats_earlier_line",
    *_BYTE_CLASSES,
    *_WORD_RATIO_FEATURES,
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts, concatenated in input order."""

    features: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each non-blank line's :data:`FEATURES`, character length and position in its text."""
    block = TextBlock(texts)
    lines, words = block.lines, block.words
    has_words = block.words_per_line > 0
    n_words = block.words_per_line[has_words]
    n_bytes = (lines.ends - lines.starts)[has_words]
    byte_counts = block.count_bytes(lines.starts, list(_BYTE_CLASSES.values()))[
        :, has_words
    ]

    word_hashes = block.hashes(words)
    word_lengths = words.ends - words.starts
    word_to_line = np.repeat(np.arange(len(n_words)), n_words)
    first_word_indices = segment_offsets(n_words)
    last_word_indices = first_word_indices + n_words - 1
    first_bytes = block.data[words.starts]
    repeats_previous_word = word_hashes == np.roll(word_hashes, 1)
    repeats_previous_word[first_word_indices] = False
    _, is_duplicate_bigram = flag_duplicates(
        window_hashes(word_hashes, 2), word_to_line
    )
    is_duplicate_bigram[last_word_indices] = False
    word_flags = (
        word_lengths <= 3,
        word_lengths >= 16,
        ~_table(string.ascii_letters.encode() + bytes(range(0xC0, 0x100)))[first_bytes],
        repeats_previous_word,
        flag_duplicates(word_hashes, word_to_line)[1],
        is_duplicate_bigram,
    )
    ratios = [
        *(byte_counts / n_bytes),
        *(segment_sums(flag, n_words) / n_words for flag in word_flags),
    ]
    features = (
        np.log(n_words),
        np.log(segment_sums(word_lengths, n_words) / n_words),
        _table(_BYTE_CLASSES["capitals"])[first_bytes[first_word_indices]],
        _table(b".!?\"'")[block.data[words.ends[last_word_indices] - 1]],
        flag_duplicates(block.hashes(lines), lines.owners)[1][has_words],
        *ratios,
    )
    positions = np.arange(len(has_words)) - segment_offsets(lines.counts)[lines.owners]
    return LineFeatures(
        features=np.column_stack(features).astype(np.float32),
        lengths=n_bytes - byte_counts[0],
        positions=positions[has_words],
        per_text=segment_sums(has_words, lines.counts),
    )


def _table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
