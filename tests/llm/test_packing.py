from __future__ import annotations

from collections import defaultdict
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import packing
from rowtide.llm.packing import (
    assemble_sequences,
    best_fit,
    pack,
    pack_documents,
    pack_sequences,
    training_costs,
)
from rowtide.llm.tokens import encode, load_tokenizer
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag

COSTS = training_costs((16, 32, 64), fixed=2, attention_parity=200)


def plan_cost(plan):
    return sum(COSTS[capacity] for capacity in plan.capacities)


@given(st.lists(st.integers(1, 64), max_size=60))
@settings(deadline=None)
def test_bins_are_contiguous_minimal_and_cost_no_more_than_fixed_length(sizes):
    sizes = sorted(sizes, reverse=True)
    plan = pack(sizes, COSTS)
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, plan.bins, plan.offsets, strict=True):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += size
    assert plan.capacities == [
        min(length for length in COSTS if length >= bin_loads[i])
        for i in sorted(bin_loads)
    ]
    assert plan_cost(plan) <= plan_cost(pack(sizes, {64: COSTS[64]}))


def test_best_fit_picks_tightest_bin_or_opens_cheapest_capacity():
    plan = best_fit([40, 30, 25, 2], COSTS, sorted(COSTS))
    assert (plan.bins, plan.capacities) == ([0, 1, 2, 1], [64, 32, 32])


def test_sequences_contain_every_token_exactly_once(spark):
    rng = Random(0)
    tokenizer = load_tokenizer()
    costs = training_costs((128, 256, 512))
    rows = [(doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(200)]
    rows += (
        edge_case_rows(long_words=5000) + [(7000, "the same <|endoftext|> row")] * 100
    )
    corpus = with_conflicting_columns(documents(spark, rows))
    placements = pack_documents(corpus, tokenizer, costs, pieces_per_shard=120)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(corpus, placements, tokenizer).collect()
    }
    actual = [
        (
            row.doc_id,
            row.first_token,
            sequences[row.sequence_id].tokens[row.offset : row.offset + row.n_tokens],
        )
        for row in placements.collect()
    ]
    encoded = [(doc_id, encode(tokenizer, text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 512])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    ]
    assert bag(actual) == bag(expected)
    assert all(
        len(row.tokens) <= row.capacity and row.capacity in costs
        for row in sequences.values()
    )
    total_tokens = sum(len(row.tokens) for row in sequences.values())
    assert (
        total_tokens
        == sum(len(ids) for _, ids in encoded)
        > 0.95 * sum(row.capacity for row in sequences.values())
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    rng = Random(0)
    tokenizer = load_tokenizer()
    costs = training_costs((128, 256))
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(100)
    ] + [(None, "the same row")] * 20
    expected = bag(
        pack_documents(documents(spark, rows), tokenizer, costs, pieces_per_shard=40)
    )
    monkeypatch.setattr(packing, "_COPIES_PER_RUN", 7)
    reordered_df = documents(spark, rows[::-1]).repartition(5)
    assert (
        bag(pack_documents(reordered_df, tokenizer, costs, pieces_per_shard=40))
        == expected
    )


def test_pack_sequences_matches_separate_pack_and_assemble(spark):
    rng = Random(0)
    tokenizer = load_tokenizer()
    costs = training_costs((128, 256, 512))
    rows = [(doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(100)]
    corpus = with_conflicting_columns(
        documents(
            spark,
            rows + edge_case_rows(long_words=5000) + [(7000, "the same row")] * 100,
        )
    )
    placements = pack_documents(corpus, tokenizer, costs, pieces_per_shard=60)
    sequences = pack_sequences(corpus, tokenizer, costs, pieces_per_shard=60)
    assembled_df = assemble_sequences(corpus, placements, tokenizer)
    assert bag(sequences.selectExpr("* EXCEPT (pieces)", "pieces.offset")) == bag(
        assembled_df
    )
    pieces = sequences.selectExpr("sequence_id", "capacity", "inline(pieces)")
    assert bag(pieces) == bag(placements.select(pieces.columns))


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), load_tokenizer()).collect() == []
