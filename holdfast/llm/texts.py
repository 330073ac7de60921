"""Vectorized word and line operations on batches of texts, using offsets into a UTF-8 buffer."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from one block fit in the CPU cache.
BLOCK_BYTES = 1 << 19

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
# Bytes that follow the leading byte of a multi-byte UTF-8 character.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each covering at most ``block_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff(segment_offsets(sizes) // block_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of lengths)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - segment_offsets(lengths), lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of an integer array. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[np.cumulative_sum(lengths, include_initial=True)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return combined


def flag_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicates within each group: all occurrences, and all but the first."""
    keys = hashes + group_ids.astype(np.uint64) * _GOLDEN_RATIO_64
    order = np.argsort(keys)
    keys = keys[order]
    equals_prev = np.r_[False, keys[1:] == keys[:-1], False][: len(keys) + 1]
    in_run = equals_prev[1:] | equals_prev[:-1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[in_run]] = True
    not_first = is_duplicate.copy()
    not_first[
        np.minimum.reduceat(order[in_run], np.flatnonzero(~equals_prev[:-1][in_run]))
    ] = False
    return is_duplicate, not_first


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges within a block, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBlock:
    """A buffer of concatenated, newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*encoded, bytes(8)])
        self.raw = joined.lower() if lower_ascii else joined
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.data = np.frombuffer(self.raw, np.uint8, self.bounds[-1])

    @cached_property
    def words(self) -> Spans:
        """The spans of all whitespace-delimited words."""
        in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    @cached_property
    def lines(self) -> Spans:
        """The spans of all lines, including blank ones, without the trailing newline."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.r_[0, ends[:-1] + 1], ends)

    @cached_property
    def words_per_line(self) -> np.ndarray:
        """The word count of each line in :attr:`lines`."""
        return np.diff(np.searchsorted(self.words.starts, self.lines.ends), prepend=0)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build :class:`Spans` from sorted byte ranges, counting the ranges in each text."""
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        chunk_counts = (spans.ends - spans.starts + 7) >> 3
        offsets = np.repeat(
            spans.starts - 8 * segment_offsets(chunk_counts), chunk_counts
        )
        offsets += np.arange(0, 8 * len(offsets), 8)
        remaining = np.repeat(spans.ends, chunk_counts) - offsets
        chunks = np.ndarray(len(self.data), "<u8", self.raw, strides=(1,))[offsets]
        chunks &= _LOW_BYTE_MASKS.take(remaining, mode="clip")
        chunks += remaining.view(np.uint64) * _GOLDEN_RATIO_64
        return segment_sums(mix64(chunks), chunk_counts)

    def count_bytes(self, starts: np.ndarray, classes: Sequence[bytes]) -> np.ndarray:
        """Count the bytes of each class between consecutive starts. Classes must be disjoint."""
        lookup = bytearray(256)
        for class_id, byte_values in enumerate(classes, 1):
            for byte in byte_values:
                lookup[byte] = class_id
        class_ids = np.frombuffer(self.raw.translate(lookup), np.uint8, len(self.data))
        boundaries = np.r_[starts, len(self.data)]
        class_offsets = [
            np.flatnonzero(class_ids == i + 1) for i in range(len(classes))
        ]
        return np.array(
            [np.diff(np.searchsorted(offsets, boundaries)) for offsets in class_offsets]
        )
