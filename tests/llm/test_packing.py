import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from roostcast.llm import packing
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text


def sum_squared_gap_counts(gaps: list[int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity, gaps = Random(1), 20, []
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(lengths, capacity), strict=True
    ):
        candidates = {
            n: [*gaps[:n], gap - length, *gaps[n + 1 :]]
            for n, gap in enumerate([*gaps, capacity])
        }
        min_cost = min(
            (sum_squared_gap_counts(new_gaps), new_gaps[n])
            for n, new_gaps in candidates.items()
            if new_gaps[n] >= 0
        )
        gaps = candidates[sequence_id]
        assert (sum_squared_gap_counts(gaps), gaps[sequence_id]) == min_cost
        assert offset + length + gaps[sequence_id] == capacity


def test_packing_is_close_to_the_lower_bound():
    rng = Random(2)
    lengths = sorted(
        (min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(3000)),
        reverse=True,
    )
    assert packing.pack_by_sum_of_squares(lengths, 4096)[
        0
    ].max() + 1 <= 1.005 * math.ceil(sum(lengths) / 4096)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_by_sum_of_squares([length], 10)


def test_packing_round_trips_all_documents_across_shards(spark, encode):
    rng, capacity = Random(3), 512
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a " * (capacity - 1)),
        *((10 + n, generate_text(rng, 3 * n)) for n in range(90)),
    ]
    pieces_df = packing.tokenize_into_pieces(
        make_documents(spark, rows), capacity=capacity
    )
    packed_df = packing.pack_pieces(pieces_df, capacity, pieces_per_shard=100).cache()
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, _, ids in collect_rows(packing.assemble_sequences(packed_df))
    }
    actual_pieces = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    encoded = [(doc_id, [*encode(text or ""), 1]) for doc_id, text, *_ in rows]
    assert actual_pieces == Counter(
        (doc_id, start // capacity, start, tuple(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    assert max(map(len, sequences.values())) == capacity
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in encoded)


def test_empty_input_returns_no_sequences(spark):
    assert packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_into_pieces(make_documents(spark, [])))
    ).isEmpty()
