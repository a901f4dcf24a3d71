"""Test that packing places each token exactly once and is as efficient as best-fit decreasing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, in_order, table
from tiercast.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    count_packing_groups,
)

ENCODED_SCHEMA = "doc_id long, ids binary"


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_sequence(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    remaining_capacities = []
    for length in [rng.randint(1, window) for _ in range(600)]:
        best_fit_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=window,
        )
        sequence_id, offset = packer.place(length)
        if best_fit_capacity == window:
            remaining_capacities.append(window)
        assert remaining_capacities[sequence_id] == best_fit_capacity == window - offset
        remaining_capacities[sequence_id] -= length


def test_sequences_contain_each_document_exactly_once(spark):
    rng = random.Random(0)
    sizes = [0, 31, 32, 63, 5000, *(rng.randrange(70) for _ in range(400))]
    documents = [
        (doc_id, np.arange(1, size + 1, dtype="<u4").tobytes())
        for doc_id, size in enumerate(sizes)
    ]
    documents += [(None, None), (None, None), documents[7]]
    pieces_df = split_into_pieces(table(spark, documents, ENCODED_SCHEMA), 32, end_id=0)
    pieces_df = pieces_df.withColumn("offset", F.create_map(F.lit("clash"), F.lit(1)))
    packed_df = pack_pieces(pieces_df, 32, groups=3)
    rows = packed_df.collect()
    assert in_order(rows) == in_order(
        pack_pieces(pieces_df.repartition(5), 32, groups=3).collect()
    )

    expected = []
    for doc_id, ids in documents:
        ids_with_eos = (ids or b"") + bytes(4)
        expected += [
            (doc_id, pos // 4, ids_with_eos[pos : pos + 128])
            for pos in range(0, len(ids_with_eos), 128)
        ]
    assert in_order((row.doc_id, row.start, row.ids) for row in rows) == in_order(
        expected
    )

    ids_by_sequence = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        assert 4 * row.offset == len(ids_by_sequence[row.sequence_id])
        ids_by_sequence[row.sequence_id] += row.ids
    assert sum(map(len, ids_by_sequence.values())) > 0.97 * 128 * len(ids_by_sequence)
    padding = (9).to_bytes(4, "little")
    sequences = (
        assemble_sequences(packed_df, 32, pad_id=9)
        .select("sequence_id", "ids")
        .collect()
    )
    assert dict(sequences) == {
        sequence_id: (ids + padding * 32)[:128]
        for sequence_id, ids in ids_by_sequence.items()
    }


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        table(spark, [(None,), (0,), (9,), (8,)], "length long"), 8, groups=1
    )
    assert dict(packed_df.select("length", "offset").collect()) == {
        None: None,
        0: None,
        9: None,
        8: 0,
    }
    assert pack_pieces(
        split_into_pieces(table(spark, [], ENCODED_SCHEMA), 8, 0), 8, groups=1
    ).isEmpty()


def test_group_count_scales_with_input_size(spark):
    assert count_packing_groups(table(spark, [], TEXTS_SCHEMA)) == 1
    assert (
        count_packing_groups(
            table(spark, [(1, "x" * 25), (2, None)], TEXTS_SCHEMA), group_bytes=10
        )
        == 3
    )
