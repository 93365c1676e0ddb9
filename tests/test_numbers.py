from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.builders import make_df, to_money
from tillbook.functions.numbers import (
    float_to_amount,
    is_missing,
    to_amount,
    to_quantity,
)

pytestmark = pytest.mark.usefixtures("spark")

NOT_NUMERIC = [
    *(
        "inf",
        "12,50",
        "3 pcs",
        ".",
        "-",
        "1e",
        "e1",
        "1.2.3",
        "5\n",
        "\t5",
        "0x1",
        "1d",
    ),
    "\N{ARABIC-INDIC DIGIT THREE}",
]

# Long runs of zeros and nines expose double-rounding errors.
DIGIT_CHUNKS = st.sampled_from(["0", "5", "9", "1", "4", "0" * 17, "9" * 17])
DIGITS = st.lists(DIGIT_CHUNKS, max_size=4).map("".join)
NUMBER_TEXTS = st.tuples(
    st.sampled_from(["", "-", "+", " "]),
    DIGITS,
    st.sampled_from(["", "."]),
    DIGITS,
    st.just("") | st.integers(-45, 45).map("E{:+d}".format),
    st.sampled_from(["", " "]),
).map("".join)


def convert(function, values, data_type="string") -> dict:
    df = make_df([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


def test_quantities_are_truncated_toward_zero():
    expected = {
        "5": 5,
        "5.0": 5,
        "-5.7": -5,
        " +003 ": 3,
        ".5": 0,
        "7.": 7,
        "1.2E+01": 12,
        "0." + "9" * 60: 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "NA": None,
        None: None,
    }
    assert convert(to_quantity, expected) == expected


def test_amounts_are_rounded_half_even_from_exact_value():
    expected = {
        "2.675": "2.68",
        "0.125": "0.12",
        "-0.135": "-0.14",
        "0.125" + "0" * 60 + "1": "0.13",
        "0.134" + "9" * 60: "0.13",
        "1250e-4": "0.12",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        "1e17": None,
    }
    assert convert(to_amount, expected) == {
        text: to_money(value) for text, value in expected.items()
    }


@pytest.mark.parametrize("function", [to_quantity, to_amount])
def test_extreme_exponents_do_not_fail_or_hang(function):
    expected = {
        "1e-999999999999": 0,
        "0e999999999999": 0,
        "1e999999999999": None,
        "1e" + "9" * 400: None,
    }
    assert convert(function, expected) == expected


@pytest.mark.parametrize("function", [to_quantity, to_amount])
def test_non_numeric_strings_convert_to_null(function):
    assert convert(function, NOT_NUMERIC) == dict.fromkeys(NOT_NUMERIC)


def test_missing_value_markers_match_exactly_after_trimming():
    expected = dict.fromkeys([None, "", "  ", " NA ", "#N/A N/A"], True) | {
        "na": False,
        "0": False,
    }
    assert convert(is_missing, expected) == expected


@settings(max_examples=15)
@given(st.lists(NUMBER_TEXTS, min_size=60, max_size=80))
def test_conversion_matches_exact_fraction_reference(texts):
    assert convert(to_quantity, texts) == {
        text: by_hand.quantity(text) for text in texts
    }
    assert convert(to_amount, texts) == {text: by_hand.amount(text) for text in texts}


def test_floats_are_rounded_from_decimal_repr():
    half_cents = [thousandths / 1000 for thousandths in range(-3005, 200_000, 10)]
    values = [*half_cents, 0.1 + 0.2, 1e-300, 9e15]
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for v in values
    }
    assert convert(float_to_amount, values, "double") == expected


def test_non_finite_and_out_of_range_floats_convert_to_null():
    values = [None, float("nan"), float("inf"), -float("inf"), 1e16, 1e300]
    assert set(convert(float_to_amount, values, "double").values()) == {None}
