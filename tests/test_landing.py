"""Test chunked reads of files on disk, using synthetic edge-case and malformed files."""

import csv
import io
import random
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from tests.builders import (
    HEADER,
    make_csv_text,
    write_landing_file,
    read_all_files,
    collect_rows,
    sent,
    collect_values,
)
from tillbook.operators.records import csv_files, validate_files, reassemble_files
from tillbook.plans.ingest import ingest, rebuild
from tillbook.reports.files import (
    check_columns,
    build_manifest,
    summarize_rejection_reasons,
    find_resent_files,
)
from tillbook.schema import FILE_SCHEMA
from tillbook.sources import pieces
from tillbook.sources.archive import Archive
from tillbook.sources.folder import CHUNK_BYTES_SETTING, write_files
from tillbook.sources.landing import open_landing, read_landing


def generate_edge_case_csv(rng: random.Random) -> str:
    alphabet = 'ab,"\r\n\n\N{HOT PEPPER}\N{BYTE ORDER MARK}'
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\r\n", "\r\n\n"]))
    for i in range(20):
        id, name = ("".join(rng.choices(alphabet, k=rng.randrange(k))) for k in (2, 40))
        writer.writerow(sent(f"{id}{i}", name=name)[: rng.choice([6] * 9 + [3])])
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}" + "\n" * 30])
    return f'{prefix}"id"{HEADER[2:]}\n{buffer.getvalue()}x,SELL,12" Pizza,1,2,3\nlast,BUY,,1,,'


@pytest.fixture
def landing(tmp_path):
    rng = random.Random(0)
    texts = [generate_edge_case_csv(rng) for _ in range(6)]
    texts += [
        texts[0],
        "",
        "\r\n" * 40,
        "wrong;header\n" * 9,
        texts[1].encode() + b"\xff",
    ]
    for i, text in enumerate(texts):
        write_landing_file(tmp_path / "landing" / f"shop_{i + 1}_1_2022.csv", text, i)
    write_landing_file(tmp_path / "landing" / "undated.csv", texts[2])
    return tmp_path / "landing"


def test_reports_are_independent_of_chunk_size(spark, landing, configure):
    def parse_records(files_df):
        return validate_files(files_df).filter("row_no > 0")

    def run_reports():
        files_df = csv_files(read_landing(spark, landing))
        reports = (
            parse_records,
            reassemble_files,
            build_manifest,
            check_columns,
            summarize_rejection_reasons,
            find_resent_files,
        )
        return [collect_rows(report(files_df)) for report in reports]

    unchunked_results = run_reports()
    for chunk_bytes in (1, 70):
        configure({CHUNK_BYTES_SETTING: str(chunk_bytes)})
        assert run_reports() == unchunked_results


def test_archive_stores_chunks_and_restores_original_bytes(
    spark, landing, tmp_path, configure
):
    expected = collect_rows(
        ingest(spark, landing, tmp_path / "whole", tmp_path / "from whole")
    )
    configure({CHUNK_BYTES_SETTING: "16"})
    assert (
        collect_rows(ingest(spark, landing, tmp_path / "archive", tmp_path / "table"))
        == expected
    )
    assert (
        collect_rows(rebuild(spark, tmp_path / "archive", tmp_path / "rebuilt"))
        == expected
    )

    archive = Archive(spark, tmp_path / "archive")
    assert max(map(len, collect_values(archive.raw.read(), "file_text"))) < 150
    assert (
        max(
            len(text or "")
            for text in collect_values(archive.quarantine.read(), "raw_text")
        )
        < 150
    )
    archive.raw.restore(tmp_path / "restored")
    restored = {
        path.name: content
        for path, content in read_all_files(tmp_path / "restored").items()
    }
    assert restored == {path.name: path.read_bytes() for path in landing.glob("shop_*")}


def test_unterminated_quote_rejects_only_its_record(
    spark, tmp_path, configure, monkeypatch
):
    def collect_records():
        validated_df = validate_files(csv_files(read_landing(spark, tmp_path)))
        return collect_rows(
            validated_df, "file_name", "row_no", "id", "raw_text", "reason"
        )

    monkeypatch.setattr(pieces, "MAX_ROW_BYTES", 5000)
    malformed_rows = [
        '"never closed' + "\nmore" * 40_000,
        'a,"' + "line\n" * 500 + '""never closed',
    ]
    trailing_rows = [sent(f"later{i}") for i in range(500)]
    for i, row in enumerate(malformed_rows, 1):
        text = make_csv_text(sent(name='"Green\nTea"'), row, *trailing_rows)
        write_landing_file(tmp_path / f"shop_{i}_1_2022.csv", text)
    unchunked_records = collect_records()
    configure({CHUNK_BYTES_SETTING: "1000"})
    chunked_records = collect_records()
    assert sum(reason is None for *_, reason in chunked_records) == 2 * 501
    assert chunked_records == unchunked_records


@pytest.mark.parametrize(
    "row", ["x" * 200_000, '"closed' + "\nlate" * 40_000 + '"'], ids="ab"
)
def test_oversized_row_rejects_only_its_file(
    spark, tmp_path, configure, monkeypatch, row
):
    configure({CHUNK_BYTES_SETTING: "1000"})
    monkeypatch.setattr(pieces, "MAX_ROW_BYTES", 5000)
    write_landing_file(tmp_path / "bad_1_1_2022.csv", make_csv_text(sent(), row))
    write_landing_file(tmp_path / "good_1_1_2022.csv", make_csv_text(*[sent()] * 500))
    validated_df = validate_files(csv_files(read_landing(spark, tmp_path)))
    assert set(collect_rows(validated_df, "file_name", "reason")) == {
        ("bad_1_1_2022.csv", "row_too_long"),
        ("good_1_1_2022.csv", None),
    }
    assert (
        max(len(text or "") for text in collect_values(validated_df, "raw_text"))
        == 1000
    )


def test_file_modified_after_listing_is_deferred_to_next_listing(spark, tmp_path):
    write_landing_file(tmp_path / "steady.csv", "a")
    write_landing_file(tmp_path / "rewritten.csv", "b")
    landing_area = open_landing(spark, tmp_path)
    listing_df = landing_area.listing()
    write_landing_file(tmp_path / "rewritten.csv", "c", minute=1)
    assert collect_values(landing_area.read(listing_df), "file_text") == ["a"]
    assert collect_values(landing_area.read(), "file_text") == ["a", "c"]


@pytest.fixture
def task_peaks(spark, monkeypatch, tmp_path_factory):
    """Return a callable listing the peak Python memory, in bytes, of completed Arrow tasks."""
    peaks_dir = tmp_path_factory.mktemp("peaks")
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            yield from func(batches)
            (peaks_dir / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()

        def warm_up_and_trace(batches):
            # Arrow lazily imports modules on first array creation, so trigger that before tracing.
            pa.array([0])
            return trace_memory(batches)

        return map_in_arrow(df, warm_up_and_trace, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return lambda: [int(path.name) for path in peaks_dir.iterdir()]


def test_listing_large_directory_uses_bounded_memory(spark, tmp_path, task_peaks):
    names = {f"shop{i}.csv" for i in range(20_000)}
    for name in names:
        (tmp_path / name).touch()
    assert collect_values(
        open_landing(spark, tmp_path).listing(), "file_name"
    ) == sorted(names)
    assert max(task_peaks()) < 3 * 2**20


def test_writing_large_upload_uses_bounded_memory(
    spark, tmp_path, task_peaks, configure
):
    # The text operators leave a batch size set on the session. Unset it; teardown restores it.
    configure({(batch_size_key := "spark.sql.execution.arrow.maxBytesPerBatch"): "1"})
    spark.conf.unset(batch_size_key)
    large_text = "".join(f"{i},\N{HOT PEPPER}\n" for i in range(1_500_000))
    texts = {
        "large.csv": large_text,
        "even.csv": "x" * 2**21,
        "empty.csv": "",
        "small.csv": "a",
    }
    uploads = [
        (i, "inbox", name, datetime(2022, 1, 1), text, None)
        for i, (name, text) in enumerate(texts.items())
    ]
    files_df = spark.createDataFrame(uploads, FILE_SCHEMA).withColumnRenamed(
        "folder", "subfolder"
    )
    write_files(files_df, tmp_path)
    written = {path.name: content for path, content in read_all_files(tmp_path).items()}
    assert written == {name: text.encode() for name, text in texts.items()}
    assert 0 < max(task_peaks(), default=0) < 8 * 2**20
