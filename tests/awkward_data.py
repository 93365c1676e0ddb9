"""Generate a small data directory in which nearly every row is an edge case.

All data is synthetic, and the malformed numbers, dates and files are intentional. Ids, names and
timestamps have low cardinality so that duplicates and ties are common.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, day, moment, to_money
from tillbook.queries.defaults import PRODUCT
from tillbook.schema import UPLOAD_COLUMNS
from tillbook.sources.datasets import SCHEMAS, dataset_path

NAMES = [
    *[PRODUCT] * 6,
    PRODUCT.lower(),
    f" {PRODUCT}\t",
    PRODUCT.replace(" ", "\N{NO-BREAK SPACE}"),
    "Cr\N{LATIN SMALL LETTER E WITH GRAVE}me",
    "Cre\N{COMBINING GRAVE ACCENT}me",
    'Beans, "large"',
    "Two\r\nlines\n",
    "Salt\\",
    "\N{HOT PEPPER}",
    "\N{FULLWIDTH TILDE}",
    "nan",
    "NA",
    "",
    " ",
    None,
]
CATEGORIES = [*["SELL"] * 6, *["BUY"] * 5, "sell", "BUY ", "7", "nan", "", None]
QUANTITIES = [
    *"1 2 3 5 8".split() * 8,
    *"5.7 -5.7 +2 003 1e1 .5 1e25 inf NA 1,5".split(),
    "",
    None,
]
AMOUNTS = [
    *"1.50 2.40 12.00 -3.60 240.00".split() * 8,
    *"2.675 0.125 -0.005 1.2E+01 1e17 9999999999999999.99 9999999999999999.995 n/a 12,50".split(),
    " 4.2 ",
    "",
    None,
]
FILE_DATES = [
    *"14_01_2022 5_1_2022 20_01_2022 22_1_20229 31_12_2021".split() * 3,
    *"3_1_0022 10_10_1582 31_12_9999 30_02_2022 1_1_22 x".split(),
]
DATE_TEXTS = [
    *["2022-01-05", "2022_01_14", "2022-1-5", "2021_12-31"] * 5,
    "2022-02-30",
    "",
    None,
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> Path:
    """Write every table in `SCHEMAS` as Parquet, leaving those missing from `tables` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), dataset_path(data_dir, name)
        )
    return data_dir


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_id(start: int, stop: int):
        edge_case_id = pick([None, "", "0", "00", " 0", "A", "a", "NA"])
        return edge_case_id if rng.random() < 0.04 else f"t{rng.randrange(start, stop)}"

    def random_typed_fields(id_start: int, id_stop: int):
        amounts = [
            None,
            0,
            -3.6,
            0.05,
            0.15,
            1,
            1.2,
            2.5,
            3,
            10,
            12,
            300,
            "9999999999999999.99",
        ]
        net, gross = (to_money(pick(amounts[:-1] * 8 + amounts)) for _ in range(2))
        quantity = pick([None, -2, 0, 1, 1, 2, 2, 3, 10])
        return (
            random_id(id_start, id_stop),
            pick(CATEGORIES),
            pick(NAMES),
            quantity,
            net,
            gross,
        )

    def random_raw_fields():
        text_fields = (random_id(250, 700), pick(CATEGORIES), pick(NAMES))
        return (*text_fields, pick(QUANTITIES), pick(AMOUNTS), pick(AMOUNTS))

    def random_file_name():
        sender = pick(["north", "North", "web shop"])
        extension = pick(["csv"] * 9 + ["CSV"])
        return f"{sender}_{pick(FILE_DATES)}{pick(['', '_b'])}.{extension}"

    def random_csv_text():
        column_order = rng.sample(range(6), 6)
        header = [UPLOAD_COLUMNS[index] for index in column_order]
        invalid_headers = [
            header[1:],
            [*header, ""],
            [*header, "id"],
            ["ID", *header[1:]],
        ]
        header = pick([header] * 12 + invalid_headers)
        rows = [header]
        for _ in range(pick([0, 2, 8, 20])):
            fields = random_raw_fields()
            record = [fields[index] for index in column_order]
            rows.append(
                pick([record] * 16 + [record[1:], [*record, ""], [], header, rows[-1]])
            )
        buffer = io.StringIO()
        quoting = pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=pick(["\n", "\r\n"])
        ).writerows(rows)
        prefix = pick(
            ["", "", "", "\N{BYTE ORDER MARK}", "\n", "\N{BYTE ORDER MARK}\r\n"]
        )
        return prefix + pick(
            [buffer.getvalue()] * 8 + [buffer.getvalue().rstrip("\r\n")] * 4 + [""]
        )

    def random_upload_time():
        return moment(rng.randrange(12) * 500)

    def random_date():
        return pick(
            [None, *map(day, (-400, -40, -9, -8, -3, -1, 0, 1, 2, 3, 5, 9, 13, 14, 20))]
        )

    stored = [(*random_typed_fields(0, 300), random_date()) for _ in range(500)]
    stored += rng.sample(stored, 40)
    csv_texts = [random_csv_text() for _ in range(60)]
    uploads = [
        (upload_id, random_file_name(), random_upload_time())
        for upload_id in rng.sample(range(-20, 200), 70)
    ]
    replayed = [(*row[:6], row[6] and str(row[6])) for row in rng.sample(stored, 20)]
    incoming = replayed + [
        (*random_typed_fields(270, 360), pick(DATE_TEXTS)) for _ in range(300)
    ]
    floats = [
        None,
        2.675,
        0.125,
        -1.005,
        0.1 + 0.2,
        12.0,
        1e-30,
        1e16,
        float("inf"),
        float("nan"),
    ]
    legacy_rows = [
        (
            *random_typed_fields(250, 350)[:4],
            pick(floats),
            pick(floats),
            pick(DATE_TEXTS),
        )
        for _ in range(150)
    ]
    return {
        "stored_transactions": stored,
        "landing_files": [
            (
                upload_id,
                f"inbox/{rng.randrange(100)}",
                name,
                uploaded_at,
                pick(csv_texts),
            )
            for upload_id, name, uploaded_at in uploads
        ],
        "upload_rows": [
            (upload_id, row_no, name, uploaded_at, *random_raw_fields())
            for upload_id, name, uploaded_at in uploads
            for row_no in rng.sample(range(1, 20), pick([1, 1, 2, 3, 12]))
        ],
        "load_batches": [
            (rng.randrange(80), n, *row) for n, row in enumerate(incoming)
        ],
        "legacy_transactions": legacy_rows + rng.sample(legacy_rows, 20),
        "report_requests": [
            (n, pick([*NAMES, "%"]), random_date()) for n in range(150)
        ],
    }
