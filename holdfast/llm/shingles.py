"""Compute word shingle sets, MinHash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdfast.llm.texts import (
    TextBlock,
    ranges,
    segment_sums,
    mix64,
    segment_offsets,
    window_hashes,
)

# Number of two-byte MinHash tokens per signature.
SIGNATURE_TOKENS = 128
SKETCH_FIELDS = (
    "n_shingles long, set_hash long, set_check long, signature binary, bits long"
)

_CELLS_PER_PRODUCT = 1 << 21


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and per-text counts.

    ASCII letters are lowercased. A text with fewer than ``width`` words has them as one shingle.
    """
    block = TextBlock(texts, lower_ascii=True)
    word_counts = block.words.counts
    # Zero-pad between texts so that a short text still yields one full-width shingle.
    offsets = segment_offsets(word_counts + width - 1)
    padded_hashes = np.zeros((word_counts + width - 1).sum(), np.uint64)
    padded_hashes[ranges(offsets, word_counts)] = block.hashes(block.words)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes(padded_hashes, width)[ranges(offsets, counts)])

    starts = segment_offsets(counts)[counts > 0]
    for start, end in pairwise([*starts.tolist(), len(shingles)]):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[starts] = True
    return shingles[is_distinct], segment_sums(is_distinct, counts)


def sketch_sets(shingles: np.ndarray, counts: np.ndarray, seed: int) -> pa.StructArray:
    """Compute the :data:`SKETCH_FIELDS` for each shingle set.

    ``set_hash`` and ``set_check`` fingerprint the set. ``bits`` packs one bit from each of the
    first 64 tokens.
    """
    hash_seeds = np.arange(1, SIGNATURE_TOKENS + 1) + seed * SIGNATURE_TOKENS
    multipliers = mix64(hash_seeds.astype(np.uint64)).astype(np.uint32) | np.uint32(1)
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    non_empty = np.flatnonzero(counts)
    starts = segment_offsets(counts)[non_empty]
    min_hashes = np.zeros((len(counts), SIGNATURE_TOKENS), np.uint64)
    for index, multiplier in enumerate(multipliers):
        min_hashes[non_empty, index] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), starts
        )
    tokens = mix64(min_hashes).astype("<u2")
    fields = {
        "n_shingles": counts,
        "set_hash": segment_sums(shingles, counts).view(np.int64),
        "set_check": segment_sums(mix64(shingles), counts).view(np.int64),
        "signature": [row.tobytes() for row in tokens],
        "bits": np.packbits(tokens[:, :64] & 1).view(np.int64),
    }
    return pa.record_batch(fields).to_struct_array()


def compute_intersection_sizes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    equals_previous = np.r_[False, sorted_shingles[1:] == sorted_shingles[:-1], False]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    set_ids = np.repeat(np.arange(len(counts)), counts)[order[is_shared]]
    shingle_ids = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    sizes = np.zeros((len(counts), len(counts)), np.int64)
    chunk_size = max(1, _CELLS_PER_PRODUCT // len(counts))
    for start in range(0, shingle_ids[-1] + 1 if len(shingle_ids) else 0, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (shingle_ids[chunk][-1] - start + 1, len(counts)), np.float32
        )
        incidence[shingle_ids[chunk] - start, set_ids[chunk]] = 1
        sizes += (incidence.T @ incidence).astype(np.int64)
    return sizes
