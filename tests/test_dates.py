from datetime import date

import pytest

from tests.builders import make_df
from tillbook.functions.dates import file_date, parse_date

pytestmark = pytest.mark.usefixtures("spark")


def convert(parser, texts) -> dict:
    df = make_df([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_file_date_parses_date_after_sender_prefix():
    expected = {
        "shop_15_01_2022.csv": date(2022, 1, 15),
        "x_5_1_2022_b.csv": date(2022, 1, 5),
        "x_29_02_20241\n.csv": date(2024, 2, 29),
        "x_31_02_2022.csv": None,
        "x_015_01_2022.csv": None,
        "x_1_1_0000.csv": None,
        "x_2022_01_15.csv": None,
        "x_till_15_01_2022.csv": None,
        "x_15_01_22.csv": None,
        "2022-01-15": None,
        "x.csv": None,
    }
    assert convert(file_date, expected) == expected


def test_parse_date_accepts_only_complete_valid_dates():
    expected = {
        "2022-01-05": date(2022, 1, 5),
        "2001_01_01": date(2001, 1, 1),
        "2022-1_5": date(2022, 1, 5),
        "2022-02-30": None,
        "2022-01": None,
        "2022-01-05 ": None,
        "2022-01-05\n": None,
        "2022-01-05T10:00": None,
        "05/01/2022": None,
        "": None,
        None: None,
    }
    assert convert(parse_date, expected) == expected
