import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from playledger.llm.mixing import (
    MixSettings,
    allocate_capped_shares,
    plan_mix,
    resample,
    allocate_sainte_lague,
    round_robin_weights,
)
from playledger.llm.queries import read_table, source_mix
from tests.llm.corpus import documents

RECIPE = MixSettings(
    {"big": 1, "mid": 2, "tiny": 5, None: 1, "absent": 9},
    block_tokens=16,
    shard_blocks=500,
)


def corpus():
    rng = random.Random(0)
    sources = (
        ["big"] * 600 + ["mid"] * 300 + ["tiny"] * 3 + [None] * 150 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 200), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id", None, "tiny"),
        (-1, None, None, "mid"),
        (-2, " \t", None, "blank"),
        *[rows[901]] * 2,
    ]
    return [*rows, *edge_cases, (-3, "very long " * 5000, None, "big")]


def totals(rows, column):
    result = Counter()
    for row in rows:
        result[row.source] += row[column]
    return result


@pytest.fixture(scope="module")
def mix(spark_at_scale):
    return plan_mix(documents(spark_at_scale, corpus()), RECIPE)


def test_allocations_match_hand_computed_values():
    votes = np.array([53.0, 24, 23])
    no_caps = np.full(3, 99)
    assert allocate_sainte_lague(votes, no_caps, 7).tolist() == [3, 2, 2]
    assert allocate_sainte_lague(np.ones(3), no_caps, 4).tolist() == [2, 1, 1]
    assert allocate_sainte_lague(votes, np.array([1, 2, 3]), 50).tolist() == [1, 2, 3]
    assert allocate_capped_shares(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 99, 99]), 100
    ).tolist() == [10, 50, 40, 0]


def test_sainte_lague_matches_sequential_allocation():
    rng = np.random.default_rng(0)
    for _ in range(30):
        weights = rng.choice([0, 0.1, 1, 3, 5, 40], 7)
        caps = rng.integers(0, 40, 7)
        allocated = np.zeros(7, int)
        for seats in range(150):
            assert (
                allocate_sainte_lague(weights, caps, seats).tolist()
                == allocated.tolist()
            )
            quotients = np.where(allocated < caps, weights / (2 * allocated + 1), 0)
            allocated[quotients.argmax()] += quotients.max() > 0


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    sizes = dict.fromkeys([None, "a", "Z", "é", ""], 1)
    assert round_robin_weights((5, 2, 1))(sizes) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_each_source_is_within_one_block_of_its_target(mix):
    rows = mix.taken().collect()
    sizes = totals(rows, "size")
    taken = totals(rows, "taken")
    targets = {row.source: row.target for row in rows}
    assert sorted(row.size for row in rows) == sorted(
        len((row[1] or "").encode().split()) for row in corpus()
    )
    unit_share = (sizes.total() - 3 * sizes["tiny"]) / 4
    assert targets == {
        "tiny": 3 * sizes["tiny"],
        "big": unit_share,
        "mid": 2 * unit_share,
        None: unit_share,
        "unwanted": 0,
        "blank": 0,
    }
    assert taken["tiny"] == targets["tiny"] and all(
        abs(taken[source] - targets[source]) <= 16 for source in targets
    )
    for row in rows:
        epochs = taken[row.source] // max(1, row.source_size)
        assert row.source_size == sizes[row.source]
        assert epochs * row.size - 16 <= row.taken <= min(3, epochs + 1) * row.size


def test_blocks_have_equal_size_and_shards_match_source_weights(mix):
    blocks = mix.spans.groupBy("shard", "source", "block").sum("tokens").collect()
    assert len({row[1:3] for row in blocks}) == len(blocks)
    assert [row.source for row in blocks if row[3] != 16] in ([], ["tiny"])
    quotas = Counter(row[:2] for row in blocks)
    for shard in range(1, max(row.shard for row in blocks)):
        block_counts = [quotas[shard, source] for source in ("big", "mid", None)]
        assert sum(block_counts) == 500 and block_counts == pytest.approx(
            [125, 250, 125], abs=1
        )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    docs = documents(session, corpus()[::-1], partitions=5)
    baseline = Counter(mix.taken().collect())
    assert Counter(plan_mix(docs, RECIPE).taken().collect()) == baseline
    assert (
        Counter(plan_mix(docs, replace(RECIPE, seed=1)).taken().collect()) != baseline
    )


def test_resampling_repeats_and_drops_whole_rows(spark):
    rows = corpus()[:-1]
    docs = documents(spark, rows)
    mixed = resample(docs, RECIPE)
    assert mixed.columns == docs.columns
    row_counts = Counter(row[:4] for row in mixed.collect())
    assert (
        row_counts.keys() <= set(rows)
        and row_counts[rows[901]] == 3 * 3
        and row_counts[None, "no id", None, "tiny"] == 3
    )
    word_counts = Counter()
    for (_, text, _, source), count in row_counts.items():
        word_counts[source] += count * len(text.split())
    assert [
        word_counts["big"],
        word_counts[None],
        word_counts["unwanted"],
    ] == pytest.approx([word_counts["mid"] / 2] * 2 + [0], abs=350)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), RECIPE).taken().collect() == []
    assert plan_mix(documents(spark, [(1, None)]), RECIPE).taken().collect() == [
        (1, 0, 0, 0, 0, None)
    ]
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, [(1, "w")]), MixSettings({None: -1}))


@pytest.mark.parametrize("n_documents", [3, 3000])
def test_blocks_have_configured_size_at_any_scale(spark, n_documents):
    docs = spark.range(n_documents).selectExpr(
        "id as doc_id", "'a' as source", "repeat('w ', 1024) as text"
    )
    blocks = (
        plan_mix(docs, MixSettings({"a": 1}))
        .spans.groupBy("block")
        .sum("tokens")
        .collect()
    )
    assert [tokens for _, tokens in blocks] == [1024] * n_documents


def reference_token_targets(sizes):
    weights, capped = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), set()
    while True:
        remaining = sizes.total() - sum(3 * sizes[source] for source in capped)
        unit_share = remaining / sum(
            weights[source] for source in sizes.keys() - capped
        )
        if not (
            over_cap := {
                source
                for source in sizes.keys() - capped
                if weights[source] * unit_share > 3 * sizes[source]
            }
        ):
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else weights[source] * unit_share
                )
                for source in sizes
            }
        capped |= over_cap


def test_sample_documents_match_reference_targets(spark, data_root):
    rows = source_mix(spark, f"{data_root}/sf0.01").collect()
    docs = read_table(spark, f"{data_root}/sf0.01").collect()
    targets = reference_token_targets(
        Counter(doc.source for doc in docs for _ in (doc.text or "").encode().split())
    )
    assert len(rows) == len(docs) and {
        row.source: row.target for row in rows
    } == pytest.approx(targets)
    assert sum(targets.values()) == pytest.approx(totals(rows, "size").total())
    assert dict(totals(rows, "taken")) == pytest.approx(targets, rel=0.005)
    assert all(row.taken <= 3 * row.size for row in rows)
