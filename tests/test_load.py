from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.builders import (
    batches,
    day,
    read_all_files,
    make_df,
    to_money,
    collect_rows,
    make_transaction,
    transactions,
    collect_values,
)
from tests.comparing import assert_same_rows
from tillbook.operators import batches as batch_rules
from tillbook.plans.load import (
    LegacyQuarantine,
    compact,
    import_legacy,
    load,
    load_batches,
)
from tillbook.queries.loading import load_new_transactions
from tillbook.sources.datasets import SCHEMAS, read_dataset, read_stored

DEFAULT_DATE = "2022_01_05"


def test_empty_load_is_noop(table, tmp_path):
    load(batches(), table)
    assert load_batches(batches(), table).isEmpty()
    assert not read_all_files(tmp_path)


def test_load_inserts_only_new_ids_and_resolves_columns_by_name(table):
    initial_df = batches(*((1, id, DEFAULT_DATE) for id in "abcde"))
    load(initial_df.select(*reversed(initial_df.columns)), table.location)
    load(
        transactions(make_transaction("a", amount=99, on=9), make_transaction("b")),
        table,
    )
    assert collect_rows(table.read()) == [make_transaction(id, on=5) for id in "abcde"]


def test_load_preserves_duplicates_of_new_id(table):
    for _ in range(2):
        load(
            batches(
                (1, "a", DEFAULT_DATE), (1, "a", DEFAULT_DATE), (1, None, DEFAULT_DATE)
            ),
            table,
        )
    assert collect_values(table.read(), "id") == [None, "a", "a"]


def test_date_is_required_only_for_new_rows(table):
    load(batches((1, "a", DEFAULT_DATE)), table)
    load(batches((1, "a", None), (1, "b", DEFAULT_DATE)), table)
    with pytest.raises(ValueError, match="no readable date"):
        load(
            batches(
                *((1, str(n), DEFAULT_DATE) for n in range(30)), (1, "z", "2022-02-30")
            ),
            table,
        )
    assert collect_values(table.read(), "id") == ["a", "b"]


@pytest.mark.usefixtures("any_size")
def test_null_date_rejects_batch_unless_id_is_in_earlier_accepted_batch(table):
    incoming_df = batches(
        *[(1, "a", DEFAULT_DATE)],
        *[(2, "a", None), (2, None, DEFAULT_DATE)],
        *[(3, None, None), (3, "c", DEFAULT_DATE), (3, "c", DEFAULT_DATE)],
        *[(4, "late", None), (4, "d", DEFAULT_DATE)],
        *[(5, "d", None), (5, "e", DEFAULT_DATE)],
        *[(6, "self", DEFAULT_DATE), (6, "self", None)],
        *[(7, "late", DEFAULT_DATE), (7, "e", "2022-01-07"), (7, "c", None)],
    )
    assert collect_values(load_batches(incoming_df, table), "batch_id") == [4, 5, 6]
    assert_same_rows(
        table.read().collect(), by_hand.load_batches(incoming_df.collect(), [])[0]
    )


@pytest.mark.usefixtures("any_size")
def test_long_batch_dependency_chain_resolves_in_few_iterations(table, monkeypatch):
    settle_spy = Mock(wraps=batch_rules._settle)
    monkeypatch.setattr(batch_rules, "_settle", settle_spy)
    dependent_rows = [(n, f"t{n - 1}", None) for n in range(1, 400)]
    incoming_df = batches(
        *dependent_rows, *((n, f"t{n}", DEFAULT_DATE) for n in range(400) if n != 300)
    )
    assert collect_values(load_batches(incoming_df, table), "batch_id") == list(
        range(301, 400)
    )
    assert table.read().count() == 300
    assert settle_spy.call_count <= 4


def test_load_spark_job_count_is_bounded(spark, data_root):
    sc = spark.sparkContext
    sc.setJobGroup("counted load", "")
    load_new_transactions(spark, data_root / "sf0.01")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted load")) < 29


@pytest.mark.usefixtures("any_size")
def test_multi_batch_load_matches_sequential_loads(spark, data_root, awkward_dir):
    for data_dir in (data_root / "sf0.01", awkward_dir):
        incoming = read_dataset(spark, data_dir, "load_batches").collect()
        expected, rejected = by_hand.load_batches(
            incoming, read_stored(spark, data_dir).collect()
        )
        assert rejected
        assert_same_rows(load_new_transactions(spark, data_dir).collect(), expected)


def test_legacy_import_converts_skips_and_quarantines_idempotently(
    spark, table, tmp_path
):
    table.append(transactions(make_transaction("stored")))
    new_row = ("nan", "nan", "nan", 2, 2.675, float("inf"), "2022-1-5")
    bad_date_row = ("b", "BUY", None, None, float("nan"), -0.0, "soon")
    existing_row = ("stored", "BUY", "Tea", 1, 1.0, 1.2, None)
    legacy_df = make_df(
        [new_row, bad_date_row] * 2 + [existing_row], SCHEMAS["legacy_transactions"]
    )

    import_legacy(legacy_df, table, tmp_path / "quarantine")
    first_run_files = read_all_files(tmp_path)
    import_legacy(legacy_df, table, tmp_path / "quarantine")

    inserted_row = ("nan", None, None, 2, to_money(2.68), None, day(5))
    assert collect_rows(table.read()) == [
        inserted_row,
        inserted_row,
        make_transaction("stored"),
    ]
    quarantined_df = LegacyQuarantine(spark, tmp_path / "quarantine").read()
    assert collect_rows(quarantined_df, "id", "transaction_date") == [("b", "soon")] * 2
    assert read_all_files(tmp_path) == first_run_files


def test_compaction_preserves_rows_in_one_sorted_file_per_month(
    spark, awkward_dir, tmp_path
):
    stored_df = read_stored(spark, awkward_dir).repartition(8)
    for _ in range(2):
        assert_same_rows(
            compact(stored_df, tmp_path).read().collect(), stored_df.collect()
        )
    partition_dirs = [path.parent for path in tmp_path.rglob("*.parquet")]
    assert len(partition_dirs) == len(set(partition_dirs)) == 5
    (january_file,) = tmp_path.glob("*/month_start=2022-01-01/*.parquet")
    dates = pq.ParquetFile(january_file).read()["transaction_date"].to_pylist()
    assert dates == sorted(dates)


def test_compaction_refreshes_target_but_refuses_to_overwrite_other_rows(tmp_path):
    compact(transactions(make_transaction("a")), tmp_path)
    compacted_table = compact(
        transactions(make_transaction("a"), make_transaction("b")), tmp_path
    )
    assert collect_values(compacted_table.read(), "id") == ["a", "b"]
    compacted_table.append(transactions(make_transaction("loaded since")))
    with pytest.raises(ValueError, match="would replace"):
        compact(transactions(make_transaction("a")), tmp_path)
