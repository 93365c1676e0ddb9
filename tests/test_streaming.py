"""Streaming recovery tests: each stream is stopped and restarted to replay a committed batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_data import write_tables
from tests.builders import (
    make_csv_text,
    day,
    write_landing_file,
    make_df,
    to_money,
    collect_rows,
    sent,
    make_transaction,
    transactions,
    make_upload,
    upload_rows,
    collect_values,
)
from tests.comparing import assert_matches_sql
from tillbook.plans.ingest import ingest
from tillbook.queries.streams import stream_daily_totals
from tillbook.queries.streams_sql import STREAM_DAILY_TOTALS
from tillbook.sources.archive import Archive
from tillbook.sources.summaries import BalanceTable, DailyTotalsTable
from tillbook.streaming import monitors
from tillbook.streaming.feeds import split_into_batches, read_parquet_stream
from tillbook.streaming.ingest import start_ingest
from tillbook.streaming.summaries import start_daily_totals, start_running_balances

MONTH_IN_MINUTES = 31 * 24 * 60


def run_with_crash_and_restart(start_query, sink, write_method: str) -> None:
    """Crash the stream right after it writes to the sink, then restart it."""
    original_write = getattr(sink, write_method)

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sink, write_method, write_and_crash)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def stream_batches(
    base_dir: Path, batches, start_query, sink, write_method: str = "upsert"
) -> None:
    for batch_id, batch_df in enumerate(batches):
        batch_df.write.parquet(str(base_dir / "inbox" / str(batch_id)))
        stream_df = read_parquet_stream(
            batch_df.sparkSession, base_dir / "inbox", batch_df.schema
        )
        run_with_crash_and_restart(
            lambda df=stream_df: start_query(df, base_dir / "progress"),
            sink,
            write_method,
        )


def test_split_into_batches_preserves_rows_and_order(spark):
    values = [None, *[5] * 40, *range(30)]
    df = make_df([(value,) for value in values], "arrival int")
    batches = [
        collect_values(batch_df, "arrival")
        for batch_df in split_into_batches(df, F.col("arrival"), 4)
    ]
    assert len(batches) == 4 and batches[-1].pop(0) is None
    assert sum(batches, []) == sorted(values[1:])


def test_ingest_is_exactly_once_across_restarts(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"

    def start_query():
        return start_ingest(
            spark, landing_dir, archive_dir, table, tmp_path / "progress"
        )

    write_landing_file(
        landing_dir / "a" / "x_15_01_2022.csv",
        make_csv_text(sent("a"), sent("")),
        MONTH_IN_MINUTES,
    )
    start_query().awaitTermination()
    reordered_csv = "category,id,description,quantity,amount_excl_tax,amount_inc_tax\n,a,,1,,\n,b,,1,,"
    write_landing_file(landing_dir / "b" / "x_01_01_2022.csv", reordered_csv, minute=0)
    run_with_crash_and_restart(start_query, table, "append")

    assert collect_rows(table.read(), "id", "transaction_date") == [
        ("a", day(15)),
        ("b", day(1)),
    ]
    archive = Archive(spark, archive_dir)
    output_dfs = (
        archive.raw.read_all_uploads(),
        archive.snapshots.read(),
        archive.quarantine.read(),
    )
    assert [df.count() for df in output_dfs] == [2, 3, 1]


def test_ingest_picks_up_overwritten_empty_and_hidden_files(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    file_batches = [
        {
            "x_15_01_2022.csv": make_csv_text(sent("a")),
            "_15_01_2022.csv": make_csv_text(sent("b")),
        },
        {
            "x_15_01_2022.csv": make_csv_text(sent("c")),
            "_in/.box/.x_1_1_2022.csv": make_csv_text(sent("d")),
        },
        {"x_15_01_2022.csv": ""},
    ]
    for minute, files in enumerate(file_batches):
        for path, text in files.items():
            write_landing_file(landing_dir / path, text, minute)
        start_ingest(
            spark, landing_dir, archive_dir, table, tmp_path / "progress"
        ).awaitTermination()

    assert collect_values(table.read(), "id") == ["a", "b", "c", "d"]
    assert Archive(spark, archive_dir).raw.read_all_uploads().count() == 5
    assert collect_values(Archive(spark, archive_dir).quarantine.read(), "reason") == [
        "empty_file"
    ]


def test_micro_batched_backlog_matches_batch_ingest_with_tied_timestamps(
    spark, table, tmp_path
):
    for day_number, ids in enumerate(["abx", "bcy", "acz", "az"], 1):
        text = make_csv_text(*map(sent, [*ids, f"own {day_number}"]))
        write_landing_file(
            tmp_path / "in" / f"x_{day_number}_1_2022.csv",
            text,
            minute=-(day_number == 4),
        )
    locations = (tmp_path / "in", tmp_path / "archive")
    start_ingest(
        spark, *locations, table, tmp_path / "at", bytes_per_batch=1
    ).awaitTermination()

    assert len(table.commits()) == 4
    streamed_rows = collect_rows(table.read(), "id", "transaction_date")
    assert streamed_rows[0] == ("a", day(4))
    assert streamed_rows == collect_rows(
        ingest(spark, *locations, tmp_path / "new"), "id", "transaction_date"
    )


@pytest.mark.parametrize("parts", [1, 2, 3])
def test_upload_with_mixed_timestamps_keeps_precedence_for_any_batch_count(
    spark, tmp_path, parts
):
    rows = [*make_upload(1, sent("a"), minute=0), *make_upload(1, sent("b"), minute=9)]
    rows += [
        *make_upload(2, sent("b", amount="90"), minute=5),
        *make_upload(3, sent("c"), minute=7),
    ]
    data_dir = write_tables(tmp_path, {"upload_rows": rows})
    totals_df = stream_daily_totals(spark, data_dir, parts)
    assert collect_rows(totals_df) == [(day(15), 3, to_money(36), to_money(36))]
    assert_matches_sql(totals_df, STREAM_DAILY_TOTALS, data_dir)


@pytest.mark.parametrize("crash_in_totals", [False, True])
def test_daily_totals_count_each_id_once(spark, table, tmp_path, crash_in_totals):
    totals = DailyTotalsTable(spark, tmp_path / "totals")
    batches = [
        upload_rows(
            make_upload(1, sent("a"), sent("b"), sent("b")),
            make_upload(2, sent("c"), name="x.csv"),
        ),
        upload_rows(
            make_upload(3, sent("a"), sent("b", "BUY")),
            make_upload(4, sent("c", amount=""), name="x_1_1_2022.csv"),
        ),
    ]
    crash_point = (totals, "upsert") if crash_in_totals else (table, "append")
    stream_batches(
        tmp_path,
        batches,
        lambda df, checkpoint: start_daily_totals(df, table, totals, checkpoint),
        *crash_point,
    )
    assert collect_rows(totals.read()) == [
        (day(1), 1, 0, 0),
        (day(15), 2, to_money(24), to_money(12)),
    ]


def test_late_row_restates_running_balance(spark, tmp_path):
    balances = BalanceTable(spark, tmp_path / "balances")
    batches = [
        transactions(make_transaction(on=2, amount=None), make_transaction(on=3)),
        transactions(
            make_transaction(on=None, amount=1),
            make_transaction(on=3, category="BUY", amount=2),
        ),
    ]
    stream_batches(
        tmp_path,
        batches,
        lambda df, checkpoint: start_running_balances(df, balances, checkpoint),
        balances,
    )
    assert collect_rows(balances.read().drop("name")) == [
        (None, to_money(1), to_money(1)),
        (day(2), None, None),
        (day(3), to_money(10), to_money(11)),
    ]


def test_rejection_monitor_accepts_arbitrarily_late_rows(spark, tmp_path):
    rejections = monitors.HourlyRejections(spark, tmp_path / "hours")
    batches = [
        upload_rows(
            make_upload(1, sent(), sent("")),
            make_upload(2, sent(), minute=MONTH_IN_MINUTES + 60),
        ),
        upload_rows(make_upload(3, sent(), sent(), name="undated.csv")),
    ]
    stream_batches(
        tmp_path,
        batches,
        lambda df, checkpoint: monitors.start_rejection_monitor(
            df, rejections, checkpoint
        ),
        rejections,
    )
    assert collect_rows(rejections.read()) == [
        (day(20), 0, 4, 1, 0.25),
        (day(51), 1, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("rows_per_run", [monitors.ROWS_PER_RUN, 1])
def test_alerts_keep_id_state_for_uploads_split_across_batches(
    spark, tmp_path, monkeypatch, rows_per_run
):
    monkeypatch.setattr(monitors, "ROWS_PER_RUN", rows_per_run)
    alerts = monitors.ResentIdAlerts(spark, tmp_path / "alerts")
    batches = [
        upload_rows(make_upload(1, sent("resent"), sent("split"), sent(""), minute=9)),
        upload_rows(
            make_upload(1, sent("resent"), sent("split"), minute=9),
            make_upload(2, sent("resent", quantity="x"), sent(""), minute=0),
        ),
    ]
    start_query = monitors.start_resent_id_alerts
    stream_batches(
        tmp_path,
        batches,
        lambda df, checkpoint: start_query(df, alerts, checkpoint),
        alerts,
    )
    assert collect_rows(alerts.read()) == [("resent", 2, 3, 2, 1)]
    assert list(
        (tmp_path / "progress" / "state").rglob("*.changelog")
    ), "state is not in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
