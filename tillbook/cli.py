"""Ingest transaction uploads and report on the stored table."""

import argparse
import datetime
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.corrections import replay_quarantine, withdraw
from tillbook.plans.ingest import ingest, ingest_each_folder, rebuild
from tillbook.plans.load import compact, import_legacy, load_batches
from tillbook.reports.balances import compute_product_running_balance
from tillbook.reports.totals import (
    count_transactions,
    compute_monthly_control_totals,
    compute_total_amount,
)
from tillbook.session import get_session
from tillbook.sources.archive import Archive
from tillbook.sources.id_index import StoredIds
from tillbook.sources.landing import pack
from tillbook.sources.summaries import BalanceTable
from tillbook.sources.transactions import TransactionTable
from tillbook.streaming.ingest import start_ingest

_ARGUMENTS = {
    "landing": {
        "help": "folder in which the CSV uploads land, or a .parquet table of them"
    },
    "archive": {"help": "location of the raw files, snapshots and quarantine"},
    "table": {"help": "location of the transaction table"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "source": {"help": "Parquet dataset of the rows to load"},
    "quarantine": {"help": "location for the rows that have no readable date"},
    "target": {"help": "location to write to"},
    "product": {"help": "the product's exact name"},
    "statement": {"help": "Spark SQL that reads the view `transactions`"},
    "name": {"help": "a function of tillbook.queries, such as history.daily_totals"},
    "data_dir": {"help": "folder with the input tables"},
    "upload_id": {
        "type": int,
        "nargs": "+",
        "help": "an upload's id, as the archive shows it",
    },
    "--history": {
        "help": "Parquet dataset of older transactions that a new table starts from"
    },
    "--extra-columns": {
        "action": "store_true",
        "help": "read files without their extra columns",
    },
    "--decimal-commas": {
        "action": "store_true",
        "help": "read commas in amounts as points",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail unless there is exactly one usable file",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "--all-uploads": {
        "action": "store_true",
        "help": "also read uploads that were replaced",
    },
    "--on": {
        "type": datetime.date.fromisoformat,
        "help": "only this day, as YYYY-MM-DD",
    },
    "--category": {"help": "only this category, such as SELL"},
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to show without --output",
    },
}


def _get_table(spark: SparkSession, args: argparse.Namespace) -> TransactionTable:
    return TransactionTable(spark, args.table, args.history)


def _get_existing_table(
    spark: SparkSession, args: argparse.Namespace
) -> TransactionTable:
    """Return the table, raising if it is missing so that a mistyped path doesn't report 0."""
    table = _get_table(spark, args)
    if not table.exists():
        raise FileNotFoundError(f"there is no transaction table at {args.table}")
    return table


def _count_added_rows(added_df: DataFrame) -> DataFrame:
    return count_transactions(added_df).toDF("rows_added")


def _ingest(spark, args):
    """archive, validate and load the landed CSV files"""
    locations = (args.landing, args.archive, _get_table(spark, args))
    return _count_added_rows(ingest(spark, *locations, strict=args.strict))


def _ingest_folders(spark, args):
    """load each folder that holds exactly one CSV file, and report on all"""
    return ingest_each_folder(
        spark, args.landing, args.archive, _get_table(spark, args)
    )


def _stream(spark, args):
    """load the files that have landed since the last run"""
    locations = (args.landing, args.archive, _get_table(spark, args), args.progress)
    options = {"every": args.every, "bytes_per_batch": args.batch_bytes}
    start_ingest(spark, *locations, **options).awaitTermination()


def _pack(spark, args):
    """copy a landing folder into a .parquet table of files"""
    pack(spark, args.landing, args.target)


def _rebuild(spark, args):
    """load a table from the raw archive alone"""
    table = _get_table(spark, args)
    return _count_added_rows(
        rebuild(spark, args.archive, table, all_uploads=args.all_uploads)
    )


def _restore(spark, args):
    """write the raw archive out as plain files"""
    Archive(spark, args.archive).raw.restore(args.target)


def _list_rejected(spark, args):
    """list the quarantined files and records"""
    return Archive(spark, args.archive).quarantine.read()


def _replay(spark, args):
    """repair quarantined records and load those that are then valid"""
    repair_options = {
        "extra_columns": args.extra_columns,
        "decimal_commas": args.decimal_commas,
    }
    table = _get_existing_table(spark, args)
    return _count_added_rows(
        replay_quarantine(spark, args.archive, table, **repair_options)
    )


def _withdraw(spark, args):
    """undo the load of some uploads, and list the changes"""
    upload_ids_df = spark.createDataFrame(zip(args.upload_id), "upload_id bigint")
    return withdraw(upload_ids_df, args.archive, _get_existing_table(spark, args))


def _load(spark, args):
    """load typed batches, and list the refused ones"""
    return load_batches(spark.read.parquet(args.source), _get_table(spark, args))


def _import_legacy(spark, args):
    """load an export with text dates and floating-point amounts"""
    import_legacy(
        spark.read.parquet(args.source), _get_table(spark, args), args.quarantine
    )


def _compact(spark, args):
    """copy the table to another location, with few files per month"""
    return compute_monthly_control_totals(
        compact(_get_existing_table(spark, args).read(), args.target).read()
    )


def _optimize(spark, args):
    """compact the table in place, and index its ids for later loads"""
    table = _get_existing_table(spark, args)
    table.compact()
    StoredIds(table).refresh()
    return compute_monthly_control_totals(table.read())


def _refresh_balances(spark, args):
    """bring saved balances up to date, and list the changes"""
    return BalanceTable(spark, args.target).refresh(_get_existing_table(spark, args))


def _count(spark, args):
    """count the transactions"""
    table = _get_existing_table(spark, args)
    return count_transactions(table.read_day(args.on) if args.on else table.read())


def _total(spark, args):
    """add up the amounts including tax"""
    return compute_total_amount(_get_existing_table(spark, args).read(), args.category)


def _balance(spark, args):
    """give a product's daily and cumulated balance"""
    return compute_product_running_balance(
        _get_existing_table(spark, args).read(), args.product
    )


def _sql(spark, args):
    """run Spark SQL on the table"""
    _get_existing_table(spark, args).create_view()
    return spark.sql(args.statement)


def _query(spark, args):
    """run a ready-made query on a data folder"""
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"tillbook.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"there is no query {args.name}") from error
    return query(spark, args.data_dir)


_COMMANDS = {
    "ingest": (_ingest, "landing archive table --history --strict"),
    "ingest-folders": (_ingest_folders, "landing archive table --history"),
    "stream": (
        _stream,
        "landing archive table progress --history --every --batch-bytes",
    ),
    "pack": (_pack, "landing target"),
    "rebuild": (_rebuild, "archive table --history --all-uploads"),
    "restore": (_restore, "archive target"),
    "rejected": (_list_rejected, "archive"),
    "replay": (_replay, "archive table --history --extra-columns --decimal-commas"),
    "withdraw": (_withdraw, "archive table upload_id --history"),
    "load": (_load, "source table --history"),
    "import-legacy": (_import_legacy, "source table quarantine --history"),
    "compact": (_compact, "table target --history"),
    "optimize": (_optimize, "table --history"),
    "refresh-balances": (_refresh_balances, "table target --history"),
    "count": (_count, "table --history --on"),
    "total": (_total, "table --history --category"),
    "balance": (_balance, "table product --history"),
    "sql": (_sql, "table statement --history"),
    "query": (_query, "name data_dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments.split(), "--output", "--rows"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = args.run(get_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"tillbook: {error}") from error
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
