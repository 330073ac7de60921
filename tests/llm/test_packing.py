"""Tests for token ids against the reference tokenizer, packing bounds and lossless round trips."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from holdfast.llm.packing import assemble_sequences, pack_pieces
from holdfast.llm.packing_plan import split_into_linear_groups, plan_packing
from holdfast.llm.queries import get_tokenizer_path
from holdfast.llm.tokens import CachingEncoder, tokenize_pieces
from tests.builders import table
from tests.llm import corpus

PIECES_SCHEMA = "doc_id long, piece int, length long"


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Count sequences, checking (sequence, offset, length) placements for overlaps, gaps and overflow."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return len(sequences)


def count_planned_sequences(lengths, capacity: int, groups: int = 192) -> int:
    plan = plan_packing(Counter(lengths), capacity, groups, large_shares=[0.2])
    slots = [(run, n) for run in plan for n in range(run.pieces)]
    ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((run.length, run.first_rank + n) for run, n in slots) == sorted(ranks)
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + position * run.length,
            run.length,
        )
        for run, (sequence, position) in (
            (run, divmod(n, run.per_sequence)) for run, n in slots
        )
    ]
    return validate_and_count_sequences(placements, capacity)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = CachingEncoder(path.read_bytes(), 16, 3000)
    rng = random.Random(1)
    fragments = [*"aB'sΣİ1.é́  \x1c\0😀  \n\t", "<|endoftext|>", "'ll", "the "]
    for _ in range(40):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(9)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_linear_grouping_splits_equal_lengths_to_balance_groups():
    groups = [list(group) for group in split_into_linear_groups({5: 1, 7: 6, 9: 1}, 3)]
    assert groups == [[(9, 1), (7, 2)], [(7, 3)], [(7, 1), (5, 1)]]


def test_configuration_packing_outperforms_best_fit_decreasing():
    # On this input, best-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert count_planned_sequences(lengths, capacity=1000, groups=10) == 900


@pytest.mark.parametrize("count", [0, 1, 2, 17, 300, 30_000])
def test_plan_assigns_every_piece_and_is_near_optimal(count):
    doc_lengths = np.random.default_rng(count).lognormal(6.4, 1, count).astype(int) + 1
    lengths = np.minimum(doc_lengths, 2048).tolist()
    assert (
        count_planned_sequences(lengths, 2048)
        <= math.ceil(1.005 * sum(lengths) / 2048) + 1
    )


def test_documents_round_trip_through_packed_sequences(spark, as_on_a_cluster):
    rng = random.Random(2)
    texts = [
        corpus.prose(rng, rng.randint(1, 4), rng.randint(1, 15)) for _ in range(120)
    ]
    rows = list(enumerate([*texts, *corpus.EDGE_CASE_TEXTS, "a " * 63, "a " * 64]))
    pieces = tokenize_pieces(
        corpus.documents(spark, rows), get_tokenizer_path(), 64, id_bytes=2
    )
    packed = pack_pieces(pieces, capacity=64)
    sequences = assemble_sequences(packed).collect()
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert validate_and_count_sequences(placements, 64) == len(sequences)

    actual = {}
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert len(ids) == sequence.n_tokens
        for offset, doc_id, start, length in sequence.spans:
            actual[doc_id, start] = ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected |= {
            (doc_id, start): ids[start : start + 64] for start in range(0, len(ids), 64)
        }
    assert actual == expected


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = table(spark, PIECES_SCHEMA, [(1, 0, 3)] * 300 + [(None, None, 7)] * 300)
    packed = pack_pieces(corpus.with_conflicting_columns(pieces), capacity=10).collect()
    assert (
        validate_and_count_sequences(
            [(r.sequence_id, r.offset, r.length) for r in packed], 10
        )
        == 300
    )
    assert len(packed) == 600 and corpus.get_conflicting_column_values(packed) == {
        corpus.CONFLICTING_COLUMNS
    }


def test_invalid_piece_length_raises(spark):
    pieces = table(
        spark, PIECES_SCHEMA, [(1, 0, length) for length in (None, 0, 5, 11)]
    )
    with pytest.raises(ValueError, match="3 pieces have no length between 1 and 10"):
        pack_pieces(pieces, capacity=10)
