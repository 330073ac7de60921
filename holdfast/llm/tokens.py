"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.tasks import Columns, map_batches
from holdfast.llm.texts import (
    TextBlock,
    ranges,
    segment_sums,
    slice_by_bytes,
    segment_offsets,
)

_MAX_CACHED_WORDS = 1 << 21
_MAX_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 1024
_IDLE_TIMEOUT_SECONDS = 3
_WHITESPACE_PROBE_TEXT = " It's  one\tline,\r\n\nand 2 more\x0b(words)\x0c. "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_piece_tokens: int = 2048,
    eos_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Each text is encoded without special tokens, then ``eos_id`` is appended. Only documents longer
    than ``max_piece_tokens`` are split. ``ids`` holds little-endian unsigned integers of
    ``id_bytes`` bytes each; an id that overflows this width fails the job. A null or empty text
    produces only ``eos_id``. Rows with a null or duplicate ``doc_id`` are tokenized independently.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read on the driver and broadcast.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def encode_and_split(encoder: CachingEncoder, batch: pa.RecordBatch) -> Columns:
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id)
        counts = counts + 1
        if int(ids.max()) >> 8 * id_bytes:
            raise ValueError(f"token id {ids.max()} does not fit {id_bytes} bytes")
        piece_counts = -(-counts // max_piece_tokens)
        row_idx = np.repeat(np.arange(len(counts)), piece_counts)
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_idx * max_piece_tokens
        lengths = np.minimum(counts[row_idx] - starts, max_piece_tokens)
        pieces = np.split(ids.astype(f"<u{id_bytes}"), np.cumsum(lengths)[:-1])
        return (
            batch["doc_id"].take(row_idx),
            piece_idx,
            starts,
            lengths,
            [p.tobytes() for p in pieces],
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with _shared_encoder(definition.value) as encoder:
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    yield encode_and_split(encoder, batch[row_slice])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), tokenize, schema
    )


class CachingEncoder:
    """A tokenizer that caches the token ids of recent words in a fixed-size hash table.

    This is several times faster than encoding full texts and produces the same ids if the
    tokenizer discards whitespace. Otherwise, it falls back to encoding full texts.
    """

    def __init__(
        self,
        definition: bytes,
        max_words: int = _MAX_CACHED_WORDS,
        max_ids: int = _MAX_CACHED_IDS,
    ) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, _ = self._encode_each([_WHITESPACE_PROBE_TEXT])
        self._by_word = np.array_equal(
            probe_ids, self._encode_each(_WHITESPACE_PROBE_TEXT.split())[0]
        )
        self._words = np.zeros(
            max_words, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        largest_id = max(self._tokenizer.get_vocab().values())
        self._ids = np.empty(max_ids, np.min_scalar_type(largest_id))
        self._id_limit = max_ids
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        block = TextBlock(texts)
        if self._used + len(block.data) > self._id_limit:
            self._words.fill(0)
            self._used = 0
        hashes = block.hashes(block.words)
        entries = self._words.take(self._slots(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = block.words.starts[misses[first]]
        ends = block.words.ends[misses[first]]
        words = [
            block.raw[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        entries[misses] = self._learn(words, new_hashes).take(inverse)
        counts = entries["count"].astype(np.int64)
        ids = self._ids[ranges(entries["start"], counts)].astype(np.uint32)
        return ids, segment_sums(counts, block.words.counts)

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        ids, counts = self._encode_each(words)
        entries = np.empty(len(words), self._words.dtype)
        entries["hash"], entries["count"] = hashes, counts
        entries["start"] = self._used + segment_offsets(counts)
        self._words[self._slots(hashes)] = entries
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._words))).view(np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()),
            counts,
        )


_get_cached_encoder = lru_cache(maxsize=1)(CachingEncoder)
_eviction_timers: list[Timer] = []


@contextmanager
def _shared_encoder(definition: bytes) -> Iterator[CachingEncoder]:
    """Reuse one encoder across a Python worker's tasks and evict it after an idle timeout."""
    while _eviction_timers:
        _eviction_timers.pop().cancel()
    try:
        yield _get_cached_encoder(definition)
    finally:
        timer = Timer(_IDLE_TIMEOUT_SECONDS, _get_cached_encoder.cache_clear)
        timer.daemon = True
        timer.start()
        _eviction_timers.append(timer)
