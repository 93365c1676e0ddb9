"""Build small test inputs. All ids, products and malformed files in the tests are synthetic."""

import datetime
import os
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import LANDING_SCHEMA, TRANSACTION_SCHEMA, UPLOAD_COLUMNS
from tillbook.sources.datasets import SCHEMAS

HEADER = ",".join(UPLOAD_COLUMNS)


def day(number: int) -> datetime.date:
    """Return the given day of January 2022. Out-of-range days roll over into other months."""
    return datetime.date(2022, 1, 1) + datetime.timedelta(number - 1)


def moment(minute: int) -> datetime.datetime:
    return datetime.datetime(2022, 1, 20) + datetime.timedelta(minutes=minute)


def to_money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(rows, schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def make_transaction(
    id="a", category="SELL", name="Tea", quantity=1, amount=12, on=1, net=None
):
    """Build a stored row. `amount` includes tax; `net` defaults to it; an int `on` is a `day` number."""
    date = day(on) if isinstance(on, int) else on
    net = amount if net is None else net
    return (id, category, name, quantity, to_money(net), to_money(amount), date)


def transactions(*rows) -> DataFrame:
    return make_df(rows, TRANSACTION_SCHEMA)


def batches(*rows) -> DataFrame:
    """Build a DataFrame of typed load batches from (batch id, id, date string) tuples."""
    batch_rows = [
        (batch_id, n, *make_transaction(id, on=date))
        for n, (batch_id, id, date) in enumerate(rows)
    ]
    return make_df(batch_rows, SCHEMAS["load_batches"])


def sent(
    id="a", category="SELL", name="Tea", quantity="1", net="10.00", amount="12.00"
):
    """Return the six raw string fields of an uploaded row."""
    return (id, category, name, quantity, net, amount)


def make_upload(upload_id: int, *rows, name="shop_15_01_2022.csv", minute=None):
    """Build the rows of one upload. Upload times follow id order unless `minute` is given."""
    uploaded_at = moment(upload_id if minute is None else minute)
    return [(upload_id, n, name, uploaded_at, *row) for n, row in enumerate(rows, 1)]


def upload_rows(*uploads) -> DataFrame:
    return make_df([row for rows in uploads for row in rows], SCHEMAS["upload_rows"])


def make_csv_text(*rows) -> str:
    """Build CSV text with the standard header. Each row is either six fields or a raw line."""
    lines = [row if isinstance(row, str) else ",".join(row) for row in rows]
    return "\n".join([HEADER, *lines, ""])


def make_landing_df(*files) -> DataFrame:
    """Build a landing DataFrame from (path, text) tuples, numbered from 1 in arrival order."""
    rows = [
        (n, *os.path.split(path), moment(n), text)
        for n, (path, text) in enumerate(files, 1)
    ]
    return make_df(rows, LANDING_SCHEMA)


def write_landing_file(path: Path, content: str | bytes, minute: int = 0) -> None:
    """Write a file to a landing directory, setting its mtime to simulate arrival at `minute`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    mtime = moment(minute).replace(tzinfo=datetime.timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def read_all_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
