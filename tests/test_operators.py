"""Test the generic operators against reference results on the small- and large-data code paths."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows, collect_values
from tillbook.operators import components
from tillbook.operators.components import connected_components
from tillbook.operators.joins import (
    BROADCAST_SETTING,
    is_broadcastable,
    lookup_join,
    match_keys,
    anti_join_history,
)
from tillbook.operators.medians import lower_medians
from tillbook.operators.ranks import with_position
from tillbook.operators.sampling import sample_per_group

pytestmark = pytest.mark.usefixtures("spark")


def ids(*values):
    return make_df([(value,) for value in values], "id string")


@pytest.mark.usefixtures("any_size")
def test_lookup_join_preserves_hot_key_rows_and_is_null_safe():
    skewed_df = ids(
        *["hot"] * 50, *[None] * 20, *["absent"] * 10, "rare", ""
    ).repartition(5)
    lookup_df = make_df(
        [("hot", 1), (None, 2), ("rare", 3), ("unused", 4)], "id string, value int"
    )
    matched_counts = {("hot", 1): 50, (None, 2): 20, ("rare", 3): 1}

    def count_joined_rows(how):
        return Counter(collect_rows(lookup_join(skewed_df, lookup_df, ["id"], how)))

    assert count_joined_rows("inner") == matched_counts
    assert count_joined_rows("left") == matched_counts | {
        ("absent", None): 10,
        ("", None): 1,
    }
    assert count_joined_rows("left_semi") == {("hot",): 50, (None,): 20, ("rare",): 1}
    assert count_joined_rows("left_anti") == {("absent",): 10, ("",): 1}


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    joined_df = lookup_join(skewed_df, spark.range(32_000), ["id"])
    partition_sizes = collect_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 5


def test_broadcast_size_check_accounts_for_string_length(configure):
    configure({BROADCAST_SETTING: "1000"})
    assert is_broadcastable(ids()) and is_broadcastable(ids("a", None))
    assert not is_broadcastable(ids("a" * 1000))


@pytest.mark.usefixtures("any_size")
def test_keys_match_exactly_and_duplicates_do_not_fan_out():
    incoming_df = ids("a", "a", "A", "07", "", None, "new", "new")
    history_df = ids("a", "a", "7", None, "old")
    matched_df = match_keys(incoming_df, history_df, ["id"]).filter("stored")
    assert collect_rows(matched_df) == [(None, 1, True), ("a", 2, True)]
    assert collect_values(anti_join_history(incoming_df, history_df), "id") == [
        "",
        "07",
        "A",
        "new",
        "new",
    ]


@pytest.mark.usefixtures("any_size")
def test_connected_components_handles_chain_star_and_cycle_graphs():
    nodes = random.Random(0).sample(range(-(2**62), 2**62 - 1), 260)
    chain = nodes[:150]
    star = nodes[150:257]
    triangle = nodes[257:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
        *zip(triangle, triangle[1:] + triangle[:1]),
    ]
    edges_df = make_df(
        [(max(pair), min(pair)) for pair in pairs * 2], "node bigint, leader bigint"
    )
    expected = [
        (n, min(comp))
        for comp in (chain, star, triangle)
        for n in comp
        if n != min(comp)
    ]
    assert collect_rows(connected_components(edges_df)) == sorted(expected)


def test_connected_components_with_low_in_memory_edge_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 8)
    chain_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS leader")
    assert collect_rows(connected_components(chain_df)) == [
        (node, 0) for node in range(1, 40)
    ]


@pytest.mark.usefixtures("any_size")
def test_positions_are_contiguous_across_partitions(spark):
    numbered_df = with_position(spark.range(1000).repartition(5), [F.desc("id")])
    assert collect_rows(numbered_df, "position", "id") == list(
        enumerate(reversed(range(1000)))
    )


def test_lower_medians_are_exact():
    rng = random.Random(0)
    groups = {
        "one": [7],
        "even": [0, 0, 5, 9],
        "copies": [3] * 500 + [4] * 500,
        "one band": [10**17 + rng.randrange(1000) for _ in range(400)],
        "wide": [rng.randrange(10 ** rng.randrange(1, 18)) for _ in range(1001)],
    }
    df = make_df(
        [(key, v) for key in groups for v in groups[key]], "key string, v bigint"
    )
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert collect_rows(lower_medians(df, ["key"], "v")) == sorted(expected)


def test_duplicate_rows_are_sampled_individually(spark):
    num_groups, size = 2000, 30
    value = f"CASE WHEN id % {size} < 10 THEN NULL WHEN id % {size} < 12 THEN -1 ELSE id END"
    df = spark.range(num_groups * size).selectExpr(
        f"id DIV {size} AS key", f"{value} AS value"
    )
    sample = collect_rows(sample_per_group(df, "key", 5))

    assert Counter(row[::2] for row in sample) == {
        (key, size): 5 for key in range(num_groups)
    }
    counts = Counter((key, value) for key, value, _ in sample)
    assert all(
        count <= {None: 10, -1: 2}.get(value, 1) for (_, value), count in counts.items()
    )
    duplicate_counts = [counts[key, None] for key in range(num_groups)]
    # Hypergeometric mean and variance: 5 draws without replacement from 30 rows, 10 identical.
    assert statistics.mean(duplicate_counts) == pytest.approx(5 / 3, abs=0.08)
    assert statistics.variance(duplicate_counts) == pytest.approx(
        5 * 2 / 9 * 25 / 29, abs=0.12
    )


@pytest.mark.usefixtures("any_size")
def test_sample_depends_on_seed_but_not_row_order():
    rows = [(n % 3 or None, n % 50) for n in range(300)] + [(9, 1), (9, 1)]

    def draw_sample(input_rows, num_partitions, seed=0):
        df = make_df(input_rows, "key int, value int").repartition(num_partitions)
        return collect_rows(sample_per_group(df, "key", 5, seed))

    assert (
        draw_sample(rows, 1)
        == draw_sample(rows[::-1], 7)
        != draw_sample(rows, 1, seed=1)
    )
    assert draw_sample(rows, 1)[-2:] == [(9, 1, 2), (9, 1, 2)]
