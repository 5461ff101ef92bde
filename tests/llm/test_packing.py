"""Tests for sequence packing, using exhaustive search and per-item best fit as references."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from runledger.llm.bin_plan import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from runledger.llm.encoding import TOKEN_ID_DTYPE
from runledger.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.building import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


@cache
def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    if not items:
        return 0
    first, *rest = items
    return 1 + min(
        fewest_bins(
            tuple(sorted((Counter(rest) - Counter(subset)).elements())), capacity
        )
        for count in range(len(items))
        for subset in set(combinations(rest, count))
        if first + sum(subset) <= capacity
    )


def count_bins(plan: list[BinGroup]) -> int:
    return sum(group.count for group in plan)


def count_items_by_size(plan: list[BinGroup]) -> Counter:
    return sum(
        (Counter({size: count}) for sizes, count in plan for size in sizes), Counter()
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(0), Counter()
    for _ in range(500):
        items = sorted(
            rng.randint(rng.choice((2, 7)), 22) for _ in range(rng.randint(1, 9))
        )
        fixed, remaining = reduce_by_dominance(Counter(items), 30)
        assert count_items_by_size(fixed) + remaining == Counter(items) and all(
            sum(b.sizes) <= 30 for b in fixed
        )
        optimum = fewest_bins(tuple(items), 30)
        assert (
            count_bins(fixed) + fewest_bins(tuple(sorted(remaining.elements())), 30)
            == optimum
        )
        items_per_bin.update(len(group.sizes) for group in fixed)
    assert set(items_per_bin) == {1, 2, 3}


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        counts = Counter({rng.randint(1, 50): rng.randint(1, 30) for _ in range(8)})
        loads = []
        for size in sorted(counts.elements(), reverse=True):
            best_load = max((load for load in loads if load + size <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        plan = best_fit_decreasing(counts, 50)
        assert sorted(
            sum(sizes) for sizes, count in plan for _ in range(count)
        ) == sorted(loads)


def test_trillion_item_plan_has_few_groups_and_little_padding():
    rng = random.Random(2)
    counts = Counter(
        {size: rng.randrange(10**12 // (size + 200)) for size in range(1, 1025)}
    )
    plan = plan_bins(counts, 1024)
    assert count_items_by_size(plan) == counts and len(plan) < 4 * 1024
    assert 1024 * count_bins(plan) < 1.005 * sum(
        size * count for size, count in counts.items()
    )


def test_sequences_contain_every_token_once_without_gaps(spark, vocabulary, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, generate_text(doc_id, doc_id % 37)) for doc_id in range(10, 150)),
        *((doc_id, "copies of one length") for doc_id in range(200, 300)),
        *((300 + count, " a" * count) for count in (62, 63, 64, 127)),
        (500, generate_text(1, 20_000)),
        *[(501, "a repeated row")] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*ids_of(text), 2]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            tokens = ids[max(end - 64, 0) : end]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(tokens),
                    len(tokens),
                    np.array(tokens, TOKEN_ID_DTYPE).tobytes(),
                )
            )
    packed_df = pack_documents(documents(spark, rows), vocabulary, capacity=64)
    chunks = packed_df.collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == len(sequences[chunk.sequence_id]) // 4 <= 64 - chunk.length
        )
        sequences[chunk.sequence_id] += chunk.token_ids
    assert len(sequences) == count_bins(
        plan_bins(Counter(chunk[3] for chunk in expected), 64)
    )
    assert {
        row[0]: row.token_ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_no_documents(spark, vocabulary):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), vocabulary)).collect()
        == []
    )
