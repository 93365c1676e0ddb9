from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows
from tillbook.llm import tiles


@pytest.mark.usefixtures("spark", "any_size")
def test_tiles_are_bounded_and_cover_each_matching_pair_exactly_once():
    left = [*(("hot", n) for n in range(100)), ("rare", 0), ("left only", 0)]
    right = [*(("hot", n) for n in range(60)), ("rare", 1), ("right only", 0)]
    input_dfs = (make_df(rows, "key string, n int") for rows in (left, right))
    rows_by_tile = defaultdict(lambda: ([], []))
    for key, n, is_left, tile in tiles.assign_tiles(
        *input_dfs, ["key"], F.xxhash64("n"), 10
    ).collect():
        rows_by_tile[key, tile][not is_left].append((key, n))

    pair_counts = Counter(
        pair for sides in rows_by_tile.values() for pair in product(*sides)
    )
    assert pair_counts == Counter(
        pair for pair in product(left, right) if pair[0][0] == pair[1][0]
    )
    assert max(len(side) for sides in rows_by_tile.values() for side in sides) <= 20


def test_map_groups_does_not_split_groups_across_batches(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(tiles, "_ROWS_AT_ONCE", 20)

    def count_group_rows(batches):
        for batch in batches:
            sizes = Counter(batch["root"].tolist())
            yield pa.record_batch({"root": list(sizes), "rows": list(sizes.values())})

    input_df = spark.range(2500).selectExpr("floor(sqrt(id)) AS root")
    counts_df = tiles.map_groups(
        input_df, "root", count_group_rows, "root bigint, rows bigint"
    )
    assert collect_rows(counts_df) == [(root, 2 * root + 1) for root in range(50)]
