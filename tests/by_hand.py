"""Row-by-row reference implementation of the ingest and load rules, used to verify the jobs."""

import csv
import datetime
import io
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

from tillbook.functions.numbers import MISSING_MARKERS
from tillbook.schema import UPLOAD_COLUMNS


def _parse_number(text):
    text = (text or "").strip(" ")
    match = re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
    return Fraction(Decimal(text)) if match else None


def quantity(text):
    number = _parse_number(text)
    return (
        int(number) if number is not None and -(2**63) <= int(number) < 2**63 else None
    )


def amount(text):
    number = _parse_number(text)
    if number is None or abs(round(number * 100)) >= 10**18:
        return None
    return Decimal(round(number * 100)).scaleb(-2)


def _make_date(year, month, day):
    try:
        return datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None


def file_date(file_name):
    match = re.match(r"[^_]*_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})", file_name)
    return match and _make_date(*reversed(match.groups()))


def parse_date(text):
    match = re.fullmatch(r"([0-9]{4})[-_]([0-9]{1,2})[-_]([0-9]{1,2})", text or "")
    return match and _make_date(*match.groups())


def parse_csv_rows(text):
    stream = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [row for row in csv.reader(stream) if row]


def _cast_fields(fields):
    id, category, name, raw_quantity, *amounts = fields
    unparseable = [
        amount(a) is None and a.strip(" ") not in MISSING_MARKERS for a in amounts
    ]
    if not id or quantity(raw_quantity) is None or any(unparseable):
        return None
    return (
        id,
        category or None,
        name or None,
        quantity(raw_quantity),
        *map(amount, amounts),
    )


def _parse_records(file, extra_columns=False):
    """Return the six fields of each well-formed record, or [] if the file name or header is invalid."""
    header, *records = parse_csv_rows(file.file_text) or [[]]
    columns = [name for name in header if name in UPLOAD_COLUMNS or not extra_columns]
    is_dated_csv = file.file_name.endswith(".csv") and file_date(file.file_name)
    if not is_dated_csv or sorted(columns) != sorted(UPLOAD_COLUMNS):
        return []
    return [
        [r[header.index(c)] for c in UPLOAD_COLUMNS]
        for r in records
        if len(r) == len(header)
    ]


def repaired_records(file):
    """Return rejected records, with extra columns dropped and decimal commas changed to points."""
    was_parsed = bool(_parse_records(file))
    rejected = [
        r
        for r in _parse_records(file, extra_columns=True)
        if not (was_parsed and _cast_fields(r))
    ]
    return [[*r[:4], *(amount.replace(",", ".") for amount in r[4:])] for r in rejected]


def expected_inserts(files, stored, record_parser=_parse_records):
    """Map each inserted id to its (upload id, row) when files are loaded in arrival order."""
    existing_ids = {row[0] for row in stored}
    inserts = {}
    for file in sorted(files, key=lambda file: (file.uploaded_at, file.upload_id)):
        rows = [
            (*row, file_date(file.file_name))
            for row in map(_cast_fields, record_parser(file))
            if row
        ]
        id_counts = Counter(row[0] for row in rows)
        for row in rows:
            if id_counts[row[0]] == 1 and row[0] not in existing_ids:
                inserts.setdefault(row[0], (file.upload_id, row))
    return inserts


def ingest(files, stored):
    """Return the expected table after ingesting the landing files."""
    return [*stored, *(row for _, row in expected_inserts(files, stored).values())]


def never_loaded_ids(rows, stored):
    """Return row count, upload count and latest attempt for each id neither stored nor loaded."""
    attempts_by_id = {}
    for row in sorted(
        rows, key=lambda row: (row.uploaded_at, row.upload_id, row.row_no)
    ):
        is_valid = _cast_fields([row[column] or "" for column in UPLOAD_COLUMNS])
        status = (
            "undated"
            if not file_date(row.file_name)
            else "repeated" if is_valid else "invalid"
        )
        attempts_by_id.setdefault(row.id, []).append(
            (row.upload_id, row.file_name, status)
        )
    excluded_ids = {None, "", *(row[0] for row in stored)}
    return [
        (
            id,
            len(attempts),
            len({upload_id for upload_id, _, _ in attempts}),
            *attempts[-1],
        )
        for id, attempts in attempts_by_id.items()
        if id not in excluded_ids
        and 1 not in Counter(a[0] for a in attempts if a[2] == "repeated").values()
    ]


def load_batches(rows, stored):
    """Load the batches sequentially and return the resulting table and the rejected batch ids."""
    table, rejected_batch_ids = list(stored), []
    existing_ids = {row[0] for row in table}
    for batch_id, batch in groupby(
        sorted(rows, key=lambda row: row[0]), key=lambda row: row[0]
    ):
        new_rows = [
            (*row[2:-1], parse_date(row[-1]))
            for row in batch
            if row[2] not in existing_ids
        ]
        if all(row[-1] for row in new_rows):
            table += new_rows
            existing_ids.update(row[0] for row in new_rows)
        else:
            rejected_batch_ids.append(batch_id)
    return table, rejected_batch_ids
