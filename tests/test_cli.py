import pytest

from tests.builders import (
    batches,
    make_csv_text,
    day,
    write_landing_file,
    make_df,
    to_money,
    collect_rows,
    sent,
)
from tillbook.cli import main
from tillbook.sources.datasets import SCHEMAS


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and collects its output rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), "--output", output_path])
        return collect_rows(spark.read.parquet(output_path))

    return run_command


def test_ingest_and_query_end_to_end(run, tmp_path):
    landing, archive, table = (
        tmp_path / name for name in ("landing", "archive", "table")
    )
    rows = (sent("a"), sent("b", "BUY", amount="5"), sent("c", quantity="x"))
    write_landing_file(landing / "shop_15_01_2022.csv", make_csv_text(*rows))
    batches((1, "d", "2022-01-16"), (2, "e", None)).write.parquet(
        str(tmp_path / "batches")
    )

    assert run("ingest", landing, archive, table, "--strict") == [(2,)]
    assert run("load", tmp_path / "batches", table) == [(2,)]
    assert len(run("rejected", archive)) == 1
    assert run("count", table, "--on", "2022-01-15") == [(2,)]
    assert run("total", table, "--category", "SELL") == [(to_money(24),)]
    assert run("balance", table, "Tea") == [(day(15), 7, 7), (day(16), 12, 19)]
    assert run("sql", table, "SELECT max(id) FROM transactions") == [("d",)]


def test_maintenance_commands(run, tmp_path):
    def build_args(line: str) -> list[str]:
        return line.replace("@", f"{tmp_path}/").split()

    write_landing_file(
        tmp_path / "landing" / "shop_15_01_2022.csv", make_csv_text(sent("a"))
    )
    legacy_df = make_df(
        [("b", "BUY", "Tea", 1, 5.0, 6.0, "2022_1_2")], SCHEMAS["legacy_transactions"]
    )
    legacy_df.write.parquet(str(tmp_path / "export"))

    main(build_args("pack @landing @packed.parquet"))
    main(build_args("stream @packed.parquet @archive @table @progress"))
    main(build_args("import-legacy @export @table @quarantine"))
    main(build_args("restore @archive @restored"))

    assert (
        tmp_path / "restored/2022/01/15/shop_15_01_2022.csv"
    ).read_text() == make_csv_text(sent("a"))
    assert run(*build_args("ingest-folders @landing @archive @table"))[0][1:] == (
        1,
        "loaded",
        0,
    )
    assert run(*build_args("rebuild @archive @rebuilt")) == [(1,)]
    assert run(*build_args("compact @table @compacted")) == [
        (day(1), 2, 2, day(2), day(15), 15, 18)
    ]
    assert [
        row[3] for row in run(*build_args("refresh-balances @table @balances"))
    ] == [-6, 6]
    assert run(*build_args("optimize @table")) == run(
        *build_args("compact @table @compacted")
    )


def test_replays_quarantined_record_and_withdraws_its_upload(run, tmp_path):
    landing, archive, table = (
        tmp_path / name for name in ("landing", "archive", "table")
    )
    write_landing_file(
        landing / "shop_15_01_2022.csv", make_csv_text(sent("a", amount='"12,50"'))
    )
    assert run("ingest", landing, archive, table) == [(0,)]
    assert run("replay", archive, table, "--decimal-commas") == [(1,)]
    upload_id = run("rejected", archive)[0][0]
    assert [row[-3:] for row in run("withdraw", archive, table, upload_id)] == [
        ("delete", upload_id, None)
    ]


def test_builtin_query_prints_result(spark, empty_dir, capsys):
    main(["query", "history.count_transactions", str(empty_dir)])
    assert "row_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("count {0}/mistyped", "no transaction table"),
        ("ingest {0} {0}/archive {0}/table", "no CSV file"),
        ("query history.unknown {0}", "no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, tmp_path, command, message):
    with pytest.raises(SystemExit, match=message):
        main(command.format(tmp_path).split())
