"""Tests for quarantine replay, upload withdrawal and table maintenance. All uploads are synthetic."""

import pytest

from tests import by_hand
from tests.builders import (
    make_csv_text,
    read_all_files,
    make_df,
    make_landing_df,
    collect_rows,
    sent,
    collect_values,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tillbook.plans.corrections import replay_quarantine, withdraw
from tillbook.plans.ingest import ingest
from tillbook.queries import common_sql, maintenance, uploads
from tillbook.reports.balances import compute_running_balances
from tillbook.sources.datasets import read_dataset, read_stored
from tillbook.sources.summaries import BalanceTable


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request) -> str:
    if request.param.startswith("sf"):
        return str(request.getfixturevalue("data_root") / request.param)
    return str(request.getfixturevalue(f"{request.param}_dir"))


@pytest.fixture
def given(spark, data_dir) -> tuple[list, list]:
    """Return the landing files and the stored transactions as lists of rows."""
    files_df = read_dataset(spark, data_dir, "landing_files")
    return files_df.collect(), read_stored(spark, data_dir).collect()


def test_replay_matches_loading_repaired_records(spark, data_dir, given):
    inserts = by_hand.expected_inserts(
        given[0], by_hand.ingest(*given), by_hand.repaired_records
    )
    expected = [(upload_id, *row) for upload_id, row in inserts.values()]
    assert_same_rows(
        maintenance.replay_quarantined_records(spark, data_dir).collect(), expected
    )


def test_withdrawal_reports_diff_against_ingest_without_withdrawn_uploads(
    spark, data_dir, given
):
    sorted_files = sorted(given[0], key=lambda file: (file.uploaded_at, file.upload_id))
    latest_files = {file.file_name: file for file in sorted_files}.values()
    remaining_ids = {f.upload_id for f in latest_files}
    new_inserts = by_hand.expected_inserts(latest_files, given[1])
    expected = []
    for transaction_id, (old_upload_id, old_row) in by_hand.expected_inserts(
        *given
    ).items():
        if old_upload_id not in remaining_ids:
            new_upload_id, new_row = new_inserts.get(transaction_id, (None, None))
            change_kind = (
                "delete"
                if new_row is None
                else "same" if new_row == old_row else "update"
            )
            expected.append(
                (*(new_row or old_row), change_kind, old_upload_id, new_upload_id)
            )
    assert_same_rows(
        maintenance.withdraw_loaded_uploads(spark, data_dir).collect(), expected
    )


def test_incremental_runs_with_compaction_match_full_load(spark, data_dir):
    full_load_sql = f"""
    WITH {common_sql.INGEST_CTES}, balances AS ({common_sql.build_running_balances_sql("loaded")}), days AS (
        SELECT transaction_date AS day, count(*) AS products, sum(balance) AS balance
        FROM balances GROUP BY ALL
    )
    SELECT transaction_date, count(*) AS row_count,
        coalesce(sum(amount_inc_tax), 0) AS total_inc_tax,
        coalesce(products, 0) AS product_count, balance
    FROM loaded LEFT JOIN days ON day IS NOT DISTINCT FROM transaction_date GROUP BY ALL
    """
    assert_matches_sql(
        maintenance.maintain_table_across_runs(spark, data_dir), full_load_sql, data_dir
    )


def test_never_loaded_ids_match_reference(spark, data_dir, given):
    rows = read_dataset(spark, data_dir, "upload_rows").collect()
    expected = by_hand.never_loaded_ids(rows, given[1])
    assert_same_rows(uploads.never_loaded_ids(spark, data_dir).collect(), expected)


def ingest_texts(table, base_dir, *texts) -> None:
    files_df = make_landing_df(*(("in/shop_15_01_2022.csv", text) for text in texts))
    files_df.write.parquet(str(base_dir / "landing.parquet"))
    ingest(table.spark, base_dir / "landing.parquet", base_dir / "archive", table)


def test_each_repair_recovers_only_matching_records_and_is_idempotent(
    spark, table, tmp_path
):
    extra_column_csv = "note," + make_csv_text(
        ",noted,BUY,Tea,1,2,3", ',both,BUY,Tea,1,"2,5",3', sent("short")
    )
    comma_csv = make_csv_text(
        sent("comma", net='"12,50"'), sent("thousands", net='"1,204.50"')
    )
    ingest_texts(table, tmp_path, extra_column_csv, comma_csv)

    def replay(**repairs):
        return collect_values(
            replay_quarantine(spark, tmp_path / "archive", table, **repairs), "id"
        )

    assert replay(extra_columns=True) == ["noted"]
    assert replay(decimal_commas=True) == ["comma"]
    assert replay(extra_columns=True, decimal_commas=True) == ["both"]
    files_before = read_all_files(tmp_path)
    assert replay(extra_columns=True, decimal_commas=True) == []
    assert read_all_files(tmp_path) == files_before


def test_withdrawn_upload_is_not_reingested_and_balances_refresh(
    spark, table, tmp_path
):
    first_csv = make_csv_text(sent("a"), sent("b"))
    second_csv = make_csv_text(sent("a", "BUY"), sent("c"))
    ingest_texts(table, tmp_path, first_csv, second_csv)
    balances = BalanceTable(spark, tmp_path / "balances")
    balances.refresh(table)

    upload_ids_df = make_df([(1,)], "upload_id bigint")
    changes_df = withdraw(upload_ids_df, tmp_path / "archive", table)
    assert collect_rows(changes_df, "id", "change_kind") == [
        ("a", "update"),
        ("b", "delete"),
    ]
    files_before = read_all_files(tmp_path)
    assert withdraw(upload_ids_df, tmp_path / "archive", table).isEmpty()
    assert read_all_files(tmp_path) == files_before

    assert ingest(
        spark, tmp_path / "landing.parquet", tmp_path / "new archive", table
    ).isEmpty()
    assert collect_rows(table.read(), "id", "category") == [("a", "BUY"), ("c", "SELL")]
    balances.refresh(table)
    assert collect_rows(balances.read()) == collect_rows(
        compute_running_balances(table.read())
    )
