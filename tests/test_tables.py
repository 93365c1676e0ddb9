from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    read_all_files,
    make_df,
    make_landing_df,
    to_money,
    collect_rows,
    sent,
    make_transaction,
    transactions,
    make_upload,
    upload_rows,
    collect_values,
)
from tests.measuring import with_read_counter
from tillbook.operators import joins
from tillbook.operators.records import csv_files
from tillbook.operators.validation import validate
from tillbook.plans.load import compact, load
from tillbook.reports.balances import compute_running_balances
from tillbook.scratch import SHARED_FOLDER_SETTING, get_shared_folder
from tillbook.sources import filesystem, id_index
from tillbook.sources.archive import DailySnapshots, Quarantine, RawFiles
from tillbook.sources.id_screen import IdBloomFilter
from tillbook.sources.summaries import BalanceTable
from tillbook.sources.tables import KeyedTable
from tillbook.sources.transactions import TransactionTable


class CounterTable(KeyedTable):
    schema = "key string, value int"
    keys = ("key",)
    max_commits = 2


def test_missing_table_reads_as_empty_and_empty_append_is_noop(table, tmp_path):
    table.append(transactions())
    assert table.read().dtypes == transactions().dtypes
    assert table.read().isEmpty() and not read_all_files(tmp_path)


def test_table_includes_history_without_modifying_it(spark, tmp_path):
    transactions(make_transaction("old")).write.parquet(str(tmp_path / "history"))
    files_before = read_all_files(tmp_path / "history")
    table = TransactionTable(spark, tmp_path / "table", history=tmp_path / "history")
    table.append(
        transactions(
            make_transaction("new", on=40), make_transaction("undated", on=None)
        )
    )

    assert collect_values(table.read(), "id") == ["new", "old", "undated"]
    assert collect_values(table.read_day(day(1)), "id") == ["old"]
    assert collect_values(table.added_between(1, table.version()), "id") == [
        "new",
        "undated",
    ]
    assert read_all_files(tmp_path / "history") == files_before


def test_reopened_table_keeps_history_path_and_rejects_different_one(spark, tmp_path):
    transactions(make_transaction("old")).write.parquet(str(tmp_path / "history"))
    load(
        transactions(),
        TransactionTable(spark, tmp_path / "table", tmp_path / "history"),
    )
    load(
        transactions(make_transaction("old"), make_transaction("new")),
        tmp_path / "table",
    )
    assert collect_values(TransactionTable(spark, tmp_path / "table").read(), "id") == [
        "new",
        "old",
    ]
    with pytest.raises(ValueError, match="started from"):
        TransactionTable(spark, tmp_path / "table", tmp_path / "other history")


def test_auto_compaction_limits_commits_and_keeps_versions_readable(table):
    table.max_commits = 3
    table.append(
        transactions(*(make_transaction(f"large {n}", on=n) for n in range(400)))
    )
    (large_commit,) = table.commits()
    for i in range(7):
        table.append(transactions(make_transaction(str(i))))
        assert len(table.commits()) <= 3 and table.commits()[0] == large_commit
    assert table.read().count() == 407
    assert collect_values(table.added_between(3, 7), "id") == ["1", "2", "3", "4"]


def test_failed_and_uncommitted_writes_are_not_visible(table, tmp_path):
    table.append(transactions(make_transaction("a")))
    df = transactions(
        *(make_transaction(str(n), on=n * 31) for n in range(6))
    ).repartition(3)
    failing_expr = F.when(F.col("id") == "5", F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(df.withColumn("id", failing_expr))
    no_marker_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(
        f"{table.location}/commit=0000000003-stopped/month_start=2022-01-01"
    )

    assert collect_values(table.read(), "id") == ["a"]
    table.append(transactions(make_transaction("b")))
    assert collect_values(table.read(), "id") == ["a", "b"]


def test_commit_listing_skips_superseded_commits(spark, tmp_path, monkeypatch):
    successful_commits = [
        *(f"{version:010d}-a" for version in range(1, 502)),
        "0000000500-b-since1",
    ]
    for name in successful_commits:
        (tmp_path / f"commit={name}").mkdir()
        (tmp_path / f"commit={name}" / "_SUCCESS").touch()
    (tmp_path / "commit=0000000501-stopped-since1").mkdir()
    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)

    active_commits = CounterTable(spark, tmp_path).commits()
    assert [(commit.since, commit.version) for commit in active_commits] == [
        (1, 500),
        (501, 501),
    ]
    assert exists_spy.call_count == 3


def test_restore_rejects_non_empty_target_with_brackets_in_name(spark, tmp_path):
    target_dir = tmp_path / "restored [2022]"
    target_dir.mkdir()
    (target_dir / ".notes").touch()
    with pytest.raises(FileExistsError):
        RawFiles(spark, tmp_path / "raw").restore(target_dir)


def test_read_is_isolated_from_later_appends(table):
    table.append(transactions(make_transaction("a")))
    snapshot_df = table.read()
    table.append(snapshot_df)
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


def test_upsert_keeps_latest_row_per_key_within_commit_limit(spark, tmp_path):
    counters = CounterTable(spark, tmp_path)
    upserts = [[("a", 9), (None, 1)], [("a", None)], [("b", 3)], [(None, 0)]]
    for version, rows in enumerate(upserts, start=9):
        counters.upsert(make_df(rows, CounterTable.schema), version)
        assert counters.version() == version and len(counters.commits()) <= 2
    assert collect_rows(counters.read()) == [(None, 0), ("a", None), ("b", 3)]


def test_later_upload_replaces_only_archived_file_with_same_name(spark, tmp_path):
    files_df = csv_files(
        make_landing_df(
            ("a/x_5_1_2022.csv", "first"),
            ("a/y_05_01_2022.csv", "\N{BYTE ORDER MARK}b\r\na\n"),
            ("b/x_5_1_2022.csv", ""),
            ("b/undated.csv", "left out"),
        )
    )
    raw = RawFiles(spark, tmp_path)
    for batch_df in (files_df.filter("upload_id = 3"), files_df):
        raw.add(batch_df)
    files_before = read_all_files(tmp_path)
    raw.add(files_df)

    latest_files = collect_rows(raw.read(), "upload_id", "file_text")
    assert latest_files == [(2, "\N{BYTE ORDER MARK}b\r\na\n"), (3, "")]
    assert collect_values(raw.read_all_uploads(), "upload_id") == [1, 2, 3]
    assert list(tmp_path.glob("*/file_year=2022/file_month=1/file_day=5/*.parquet"))
    assert read_all_files(tmp_path) == files_before


def test_quarantine_stores_each_rejected_row_once(spark, tmp_path):
    quarantine = Quarantine(spark, tmp_path)
    first_upload = make_upload(1, sent(""), sent(""), sent())
    for uploads in ([first_upload], [first_upload, make_upload(2, sent(quantity="x"))]):
        quarantine.add(validate(upload_rows(*uploads)))
    assert collect_rows(quarantine.read(), "upload_id", "row_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_daily_snapshot_is_immutable_even_if_empty(spark, tmp_path):
    snapshots = DailySnapshots(spark, tmp_path)
    snapshots.add(
        upload_rows(
            make_upload(5, sent("a"), sent("a"), name="x_1_1_2022.csv", minute=1),
            make_upload(4, sent("later"), name="y_1_1_2022.csv"),
            make_upload(6, sent(quantity="x"), name="x_2_1_2022.csv"),
        )
    )
    earlier_uploads = [
        make_upload(n, sent("b"), name=f"z_{n}_1_2022.csv", minute=0) for n in (1, 2, 3)
    ]
    backfill_df = upload_rows(*earlier_uploads)
    snapshots.add(backfill_df)
    files_before = read_all_files(tmp_path)
    snapshots.add(backfill_df)

    expected = [(day(1), "a"), (day(1), "a"), (day(3), "b")]
    assert collect_rows(snapshots.read(), "snapshot_date", "id") == expected
    assert read_all_files(tmp_path) == files_before


def test_refresh_restates_later_days_and_is_idempotent(spark, table, tmp_path):
    balances = BalanceTable(spark, tmp_path / "balances")
    table.append(
        transactions(
            *(make_transaction(on=n, name=name) for n in (1, 5) for name in "XY")
        )
    )
    balances.refresh(table)
    table.append(
        transactions(make_transaction(name="X", category="BUY", amount=2, on=3))
    )
    table.append(transactions(make_transaction(name="Y", category="other", on=1)))

    assert collect_rows(balances.refresh(table)) == [
        ("X", day(3), to_money(-2), to_money(10), "insert"),
        ("X", day(5), to_money(12), to_money(22), "update"),
    ]
    files_before = read_all_files(tmp_path)
    assert (
        balances.refresh(table).isEmpty() and read_all_files(tmp_path) == files_before
    )
    assert collect_rows(balances.read()) == collect_rows(
        compute_running_balances(table.read())
    )


def test_refresh_scans_added_transactions_once(spark, tmp_path):
    balances = BalanceTable(spark, tmp_path)
    for version in (1, 2):
        added_df, rows_read = with_read_counter(
            transactions(*(make_transaction(name=name) for name in "XYZ"))
        )
        assert balances.add(added_df, version).count() == 3
        assert rows_read.value == 3


def test_refresh_handles_edge_cases_and_leaves_other_products_unchanged(
    spark, tmp_path, monkeypatch
):
    # A filter this small saturates, so the stored rows of every product pass it.
    monkeypatch.setattr(joins, "FILTER_KEYS", 1)
    edge_rows = [
        make_transaction(None, name=None),
        make_transaction(on=None),
        make_transaction(name="", amount=None),
    ]
    inactive_rows = [
        make_transaction(name="idle", on=n, amount=n) for n in (None, 1, 2)
    ]
    bulk_rows = [make_transaction(name=str(n)) for n in range(500)]
    balances = BalanceTable(spark, tmp_path)
    all_rows = []
    for version, rows in enumerate(
        [
            edge_rows + inactive_rows,
            edge_rows * 2 + bulk_rows,
            [],
            edge_rows[:1],
            bulk_rows,
        ],
        1,
    ):
        previous_balances, all_rows = collect_rows(balances.read()), all_rows + rows
        changes_df = balances.add(transactions(*rows), version).drop("change_kind")
        expected = collect_rows(compute_running_balances(transactions(*all_rows)))
        assert collect_rows(balances.read()) == expected
        assert collect_rows(changes_df) == [
            row for row in expected if row not in previous_balances
        ]


@pytest.mark.parametrize("in_place", [True, False])
def test_derived_tables_stay_consistent_after_source_compaction(
    spark, tmp_path, in_place
):
    transactions(make_transaction("old", on=1)).write.parquet(str(tmp_path / "history"))
    table = TransactionTable(spark, tmp_path / "table", tmp_path / "history")
    balances = BalanceTable(spark, tmp_path / "balances")
    bloom_filter = IdBloomFilter(spark, tmp_path / "ids")
    for day_number in (2, 3):
        balances.refresh(table)
        bloom_filter.refresh(table)
        table.append(transactions(make_transaction(str(day_number), on=day_number)))
        if in_place:
            table.compact()
        else:
            table = compact(table.read(), tmp_path / f"copy {day_number}")
    balances.refresh(table)
    bloom_filter.refresh(table)

    assert len(table.commits()) == 1 and collect_values(table.read(), "id") == [
        "2",
        "3",
        "old",
    ]
    assert collect_rows(balances.read()) == collect_rows(
        compute_running_balances(table.read())
    )
    assert (
        collect_values(bloom_filter.screen(table.read()), "maybe_stored") == [True] * 3
    )


def test_later_loads_look_up_stored_ids_using_only_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_index, "LOADS_PER_REFRESH", 2)
    monkeypatch.setattr(id_index, "FILTER_KEYS", 2)
    history_dir = tmp_path / "history"
    transactions(*map(make_transaction, [None, *map(str, range(2000))])).write.parquet(
        str(history_dir)
    )
    table = TransactionTable(spark, tmp_path / "table", history_dir)
    load(transactions(make_transaction("a")), table)
    for path in history_dir.glob("*.parquet"):
        path.write_text("made unreadable for the test")

    load(transactions(*map(make_transaction, [None, "7", "1999", "a", "b"])), table)
    load(transactions(*map(make_transaction, ["b", "c"])), table)
    assert collect_values(table.without_history().read(), "id") == ["a", "b", "c"]


@pytest.mark.parametrize("kind", [BalanceTable, IdBloomFilter])
def test_refresh_rejects_source_table_with_older_version(spark, table, tmp_path, kind):
    summary = kind(spark, tmp_path / "summary")
    table.append(transactions(make_transaction()))
    summary.refresh(table)
    with pytest.raises(ValueError, match="is at version 2"):
        summary.refresh(TransactionTable(spark, tmp_path / "another"))


@pytest.mark.usefixtures("any_size")
def test_bloom_filter_has_no_false_negatives_as_table_grows(spark, table, tmp_path):
    bloom_filter = IdBloomFilter(spark, tmp_path / "screen")
    ids_df = spark.range(60_000).selectExpr("id AS n", "md5(string(id)) AS id")
    assert bloom_filter.screen(ids_df).filter("maybe_stored").isEmpty()

    for start, end, expected_commits in (
        (0, 10_000, 1),
        (10_000, 11_000, 2),
        (11_000, 40_000, 1),
    ):
        added_df = ids_df.filter(F.col("n").between(start, end - 1))
        table.append(added_df.unionByName(transactions(), allowMissingColumns=True))
        bloom_filter.refresh(table)
        positives_df = bloom_filter.screen(ids_df).filter("maybe_stored")
        assert len(bloom_filter.commits()) == expected_commits
        assert positives_df.filter(F.col("n") < end).count() == end
        assert positives_df.filter(F.col("n") >= end).count() < 0.005 * (60_000 - end)
    filter_files = (tmp_path / "screen").glob(
        f"commit={bloom_filter.version():010d}-*/*.parquet"
    )
    assert sum(path.stat().st_size for path in filter_files) < 4 * 40_000


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
