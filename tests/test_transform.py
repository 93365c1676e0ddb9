"""Tests for the transform step in isolation. The malformed uploads are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    HEADER,
    make_csv_text,
    day,
    make_landing_df,
    collect_rows,
    sent,
)
from tillbook.operators.records import RECORDS_PER_BLOCK, csv_files
from tillbook.plans.ingest import transform
from tillbook.sources.archive import Archive, UploadSnapshots


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, tmp_path)


def rows_per_file(directory) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")]


@pytest.mark.usefixtures("as_if_large")
def test_snapshots_write_one_file_per_day_without_extra_shuffle(
    archive, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if path.startswith(archive.snapshots.location):
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    landing_df = make_landing_df(
        *(
            (f"in/shop{n}_{n % 3 + 1}_1_2022.csv", make_csv_text(sent()))
            for n in range(30)
        )
    )
    transform(csv_files(landing_df), archive)

    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange" not in plan
    assert rows_per_file(tmp_path / "snapshots") == [10, 10, 10]


@pytest.mark.parametrize("uploads", [1, 64])
def test_skewed_day_in_single_partition_is_split_across_tasks(
    archive, tmp_path, configure, uploads
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_count = RECORDS_PER_BLOCK * 32
    landing_df = make_landing_df(
        *[("in/shop_1_1_2022.csv", make_csv_text(*[sent()] * (row_count // uploads)))]
        * uploads
    )
    assert transform(csv_files(landing_df.coalesce(1)), archive).isEmpty()

    rows_per_task = rows_per_file(tmp_path / "snapshots")
    assert sum(rows_per_task) == row_count and max(rows_per_task) <= row_count / 2


def test_transform_is_idempotent_for_malformed_uploads(archive):
    landing_df = make_landing_df(
        (
            "in/x_1_1_2022.csv",
            make_csv_text(*map(sent, ["a", "twice", "twice", ""]), "a,short"),
        ),
        (
            "in/y_1_1_2022.csv",
            make_csv_text(sent("twice"), sent("twice", quantity="x")),
        ),
        ("in/x_2_1_2022.csv", None),
        ("in/x_3_1_2022.csv", ""),
        ("in/x_4_1_2022.csv", HEADER),
        ("in/undated.csv", make_csv_text(sent())),
    )
    assert transform(csv_files(make_landing_df()), archive).isEmpty()
    for _ in range(2):
        rows = collect_rows(
            transform(csv_files(landing_df), archive),
            "upload_id",
            "id",
            "transaction_date",
        )
        assert rows == [(1, "a", day(1)), (2, "twice", day(1))]

    snapshot_rows = collect_rows(archive.snapshots.read(), "upload_id", "id")
    assert snapshot_rows == [(1, "a"), (1, "twice"), (1, "twice"), (2, "twice")]
    assert collect_rows(archive.quarantine.read(), "upload_id", "reason") == [
        (1, "malformed_record"),
        (1, "missing_id"),
        (2, "bad_quantity"),
        (3, "empty_file"),
        (4, "empty_file"),
        (6, "no_date"),
    ]


def test_compacted_snapshots_have_one_file_per_day(archive, tmp_path, monkeypatch):
    monkeypatch.setattr(UploadSnapshots, "max_commits", 1)
    files_df = csv_files(
        make_landing_df(*[("in/shop_1_1_2022.csv", make_csv_text(sent()))] * 2)
    )
    for upload_id in (1, 2):
        transform(files_df.filter(files_df.upload_id == upload_id), archive)
    (compacted_dir,) = (tmp_path / "snapshots").glob("commit=*-since*")
    assert rows_per_file(compacted_dir) == [2]
