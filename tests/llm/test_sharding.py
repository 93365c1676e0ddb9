import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows
from tests.llm.corpora import assert_preserves_extra_columns
from tillbook.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.usefixtures("spark")


def records(*rows):
    return make_df(rows, "doc_id bigint, name string, bytes bigint")


def run_sharding(given, shards: int = 8, **settings):
    return assign_shards(given, shards, F.col("name"), F.col("bytes"), **settings)


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with a hot key (a third of the rows), smaller groups and key-dependent sizes."""
    rng = random.Random(0)
    names = (
        ["hot"] * 3000
        + [f"group {n % 20}" for n in range(1000)]
        + list(map(str, range(5000)))
    )
    sizes = (rng.randrange(1, 2000 if name.startswith("1") else 200) for name in names)
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(names)), names, sizes))


@pytest.mark.parametrize("max_range_size", [2**32, 1000])
def test_shards_are_balanced_sorted_and_contiguously_numbered(
    skewed_rows, max_range_size
):
    sharded_df = run_sharding(records(*skewed_rows), max_range_size=max_range_size)
    rows = collect_rows(sharded_df, "shard", "slot", "name", "doc_id", "bytes")
    assert [row[2:] for row in rows] == sorted(
        (name, doc_id, size) for doc_id, name, size in skewed_rows
    )

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, _, _, size in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert list(slots_by_shard) == list(range(8))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        size == pytest.approx(shard_sizes.total() / 8, rel=1 / 32)
        for size in shard_sizes.values()
    )


def test_group_is_split_only_to_avoid_shard_skew():
    names = (
        [f"a{n}" for n in range(980)] + ["group"] * 80 + [f"z{n}" for n in range(940)]
    )
    input_df = records(*((doc_id, name, 1) for doc_id, name in enumerate(names)))
    for share, expected_shard_count in ((0.1, 1), (0.05, 2)):
        group_df = run_sharding(input_df, 2, group_share=share).filter("name = 'group'")
        assert len(set(collect_rows(group_df, "shard"))) == expected_shard_count


def test_sharding_is_independent_of_input_order_and_partitioning(skewed_rows):
    shuffled_df = records(*skewed_rows[::-1]).repartition(7)
    assert collect_rows(run_sharding(records(*skewed_rows))) == collect_rows(
        run_sharding(shuffled_df)
    )


def test_shards_are_written_in_slot_order(skewed_rows, tmp_path, as_if_large):
    sharded_df = run_sharding(records(*skewed_rows), 3)
    write_shards(sharded_df, tmp_path / "shards")
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row[2] for row in collect_rows(sharded_df, "shard", "slot", "doc_id")
    ]


def test_handles_nulls_duplicate_rows_and_oversized_record():
    input_df = records(
        (None, None, None), (1, None, -3), *[(2, "", 0)] * 3, (None, '"\\', 10**15)
    )
    assert collect_rows(run_sharding(input_df), "shard", "slot", "doc_id") == [
        (0, 0, None),
        (0, 1, 1),
        *((0, slot, 2) for slot in (2, 3, 4)),
        (4, 0, None),
    ]


def test_handles_empty_input_and_column_name_collisions():
    assert run_sharding(records()).isEmpty()
    assert_preserves_extra_columns(run_sharding, records((1, "a", 1), (2, "b", 1)))
