import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.bin_packing import Island
from spinlog.llm.packing import (
    GeneticPacker,
    assemble_sequences,
    tokenize_and_split,
    genetic_sequence_packing,
)
from spinlog.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_input_columns,
    library_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def make_island(lengths, capacity: int, seed: int = 0) -> Island:
    return Island(np.sort(lengths)[::-1], capacity, np.random.default_rng(seed))


def reference_pieces(rows, capacity: int):
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 0]
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(pieces, capacity: int) -> int:
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(spans_by_sequence)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 21), min_size=1, max_size=40), st.sampled_from([21, 22]))
def test_initial_and_crossover_packings_are_valid_and_respect_lower_bound(
    lengths, capacity
):
    island = make_island(lengths, capacity)
    parent_a, parent_b = island.founders(2)
    for packing in (parent_a, parent_b, island.cross(parent_a, parent_b)):
        loads = island.loads(packing)
        assert (
            loads.sum() == sum(lengths) and 0 < loads.min() and loads.max() <= capacity
        )
        assert len(loads) >= island.fewest_bins() >= sum(lengths) / capacity


def test_genetic_algorithm_beats_best_fit_decreasing():
    # Each triple fills a bin exactly, an adversarial case for greedy longest-first packing.
    long_lengths, short_lengths = np.random.default_rng(0).integers(
        [[380], [250]], [[490], [260]], size=(2, 30)
    )
    island = make_island(
        np.concatenate(
            [long_lengths, short_lengths, 1000 - long_lengths - short_lengths]
        ),
        1000,
    )
    (greedy_packing,) = island.founders(1)
    assert (
        island.evolve([greedy_packing], generations=50, size=8)[0].max()
        < greedy_packing.max()
    )


def test_splits_packs_and_assembles_edge_case_rows(cluster_like):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(
            create_docs_df(cluster_like, EDGE_CASE_ROWS), "length"
        ),
        Tokenizer.load(cluster_like),
        64,
    )
    packed_df = GeneticPacker(64, cohort_pieces=5).pack(
        with_conflicting_columns(pieces_df, "offset", "cohort")
    )
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_pieces(EDGE_CASE_ROWS, 64)
    ) and preserves_input_columns(packed_df)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences_by_id) == count_valid_sequences(rows, 64)
    assert all(
        sequences_by_id[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_duplicate_rows_are_each_packed_once(spark):
    packed_rows = (
        GeneticPacker(10, cohort_pieces=500)
        .pack(create_df(spark, "length long", [(3,), (3,), (4,)] * 500))
        .collect()
    )
    assert len(packed_rows) == 1500 and count_valid_sequences(packed_rows, 10) <= 515


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        GeneticPacker()
        .pack(tokenize_and_split(create_docs_df(spark, []), Tokenizer.load(spark)))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        GeneticPacker(10).pack(
            create_df(spark, "length long", [(None,), (0,), (11,), (10,)])
        )


def test_query_packs_within_one_percent_of_lower_bound(spark, folders):
    docs = read_documents(spark, folders["medium"]).select("doc_id", "text").collect()
    rows = genetic_sequence_packing(spark, folders["medium"]).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 2048)
    )
    assert count_valid_sequences(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
