"""Example-based tests for the reports. `test_queries_against_sql` covers larger inputs."""

import pytest

from tests.builders import (
    batches,
    day,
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
from tillbook.reports import balances, prices, stock, totals, uploads
from tillbook.reports.batches import find_conflicting_resends
from tillbook.reports.questions import answer_requests
from tillbook.sources.datasets import SCHEMAS

pytestmark = pytest.mark.usefixtures("spark")


def sell(on, quantity=1, amount=12, **rest):
    return make_transaction(
        category="SELL", on=on, quantity=quantity, amount=amount, **rest
    )


def make_purchase(on, quantity=1, amount=12, **rest):
    return make_transaction(
        category="BUY", on=on, quantity=quantity, amount=amount, **rest
    )


@pytest.mark.parametrize(
    ("days", "on", "expected"),
    [
        ([], 1, 0),
        ([1, 1], 1, 2),
        ([1], -365, 0),
        ([1, 32, 1], 32, 1),
        ([1, 1, None], None, 3),
    ],
)
def test_count_transactions_with_optional_date_filter(days, on, expected):
    transactions_df = transactions(*map(sell, days))
    assert collect_rows(totals.count_transactions(transactions_df, on and day(on))) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    ("rows", "category", "expected"),
    [
        ([], None, 0),
        ([sell(1, 4, "0.10"), make_purchase(2, 5, "0.20")], None, "0.30"),
        ([sell(1, amount=None), make_purchase(1, amount=7)], None, 7),
        ([sell(1, amount=None), make_purchase(1)], "SELL", 0),
        (
            [
                sell(None, amount=10),
                make_purchase(1),
                make_transaction(category="sell"),
            ],
            "SELL",
            10,
        ),
        ([sell(1, amount="9999999999999999.99")] * 100, None, "999999999999999999"),
    ],
)
def test_total_amount_with_optional_category_filter(rows, category, expected):
    assert collect_rows(totals.compute_total_amount(transactions(*rows), category)) == [
        (to_money(expected),)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([sell(1, name="tea")], []),
        ([sell(1, amount=120), make_purchase(1, amount=60)], [(1, 60, 60)]),
        (
            [make_purchase(32, amount=60), sell(1, amount=120), sell(1, amount=36)],
            [(1, 156, 156), (32, -60, 96)],
        ),
        ([sell(1, amount=120), make_purchase(32, name="Coffee")], [(1, 120, 120)]),
        (
            [sell(1, amount=10), sell(2, amount=None), sell(3, amount=5)],
            [(1, 10, 10), (2, None, None), (3, 5, 15)],
        ),
        (
            [make_transaction(category=None, amount=None), sell(None)],
            [(None, 12, 12), (1, 0, 12)],
        ),
    ],
)
def test_product_daily_and_running_balances_are_ordered_by_date(rows, expected):
    expected_rows = [
        (day_no and day(day_no), daily, running) for day_no, daily, running in expected
    ]
    transactions_df = transactions(*rows)
    assert (
        balances.compute_product_running_balance(transactions_df, "Tea").collect()
        == expected_rows
    )
    assert balances.compute_product_daily_balance(transactions_df, "Tea").collect() == [
        row[:2] for row in expected_rows
    ]


def test_requests_are_answered_for_dates_without_transactions():
    transactions_df = transactions(
        sell(None, amount=1), sell(2), make_purchase(5), sell(3, name=None)
    )
    requests = [
        (1, None, day(3)),
        (2, "Tea", day(5)),
        (3, "T%", day(2)),
        (4, "Tea", None),
    ]
    answers_df = answer_requests(
        make_df(requests, SCHEMAS["report_requests"]), transactions_df, "Tea"
    )
    assert collect_rows(answers_df) == [
        (1, 1, None, 13),
        (2, 1, -12, 1),
        (3, 1, None, None),
        (4, 0, None, None),
    ]


def test_negative_stock_period_spans_days_without_transactions():
    transactions_df = transactions(
        sell(1, 2), sell(4, 1), make_purchase(6, 3), make_purchase(7, 1), sell(9, 5)
    )
    assert collect_rows(stock.find_negative_stock_periods(transactions_df)) == [
        ("Tea", day(1), day(6), 2, -3),
        ("Tea", day(9), None, 1, -4),
    ]


def test_fifo_costing_matches_sales_to_earlier_and_later_purchases():
    transactions_df = transactions(
        sell(1, 1),
        make_purchase(2, 4, 8),
        sell(2, 3),
        make_purchase(3, 2, 10),
        sell(4, 5),
    )
    costs_df = stock.compute_fifo_cost_of_sales(transactions_df)
    assert collect_rows(
        costs_df, "transaction_date", "cost_of_sales", "uncovered_units"
    ) == [
        (day(1), 2.0, 0),
        (day(2), 6.0, 0),
        (day(4), 10.0, 3),
    ]


def test_moving_average_cost_carries_across_arrow_batches_and_resets_per_product(
    configure,
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    transactions_df = transactions(
        make_purchase(1, name="Coffee"),
        sell(1, 3),
        make_purchase(2, 4, 8),
        sell(3, 2),
        make_purchase(4, 2, 8),
        sell(5, 9),
    )
    assert collect_rows(stock.compute_moving_average_cost(transactions_df)) == [
        ("Coffee", day(1), 1, 12.0, 12.0),
        ("Tea", day(1), 0, None, 0.0),
        ("Tea", day(2), 4, 2.0, 8.0),
        ("Tea", day(3), 2, 2.0, 4.0),
        ("Tea", day(4), 4, 3.0, 12.0),
        ("Tea", day(5), 0, 3.0, 0.0),
    ]


def test_price_history_uses_daily_mode_and_rounds_half_even():
    transactions_df = transactions(
        sell(1, 2, "0.05"),
        sell(3, 2, "0.03"),
        sell(3, 1, "0.02"),
        sell(3, 1, 9),
        sell(4, 1, 1),
        sell(4, 1, 2),
    )
    assert collect_rows(prices.build_price_history(transactions_df)) == [
        ("Tea", day(1), day(4), to_money("0.02"), 2),
        ("Tea", day(4), None, to_money(2), 1),
    ]


def test_price_exactly_ten_times_median_is_not_an_outlier():
    transactions_df = transactions(
        *(sell(1, 1, amount) for amount in (0.99, 1, 10, 10, 10, 100, 100.01))
    )
    assert collect_values(
        prices.find_price_outliers(transactions_df), "unit_price"
    ) == [to_money(0.99), to_money(100.01)]


def test_resend_can_conflict_when_each_column_matches_some_stored_row():
    stored_df = transactions(
        sell(2, id="a"), make_purchase(1, id="a"), sell(1, id="b"), sell(1, id="b")
    )
    incoming_df = batches(
        (1, "a", "2022-01-01"), (1, "b", "2022_1_1"), (1, "b", "soon"), (1, "c", None)
    )
    conflicts_df = find_conflicting_resends(incoming_df, stored_df)
    assert collect_rows(conflicts_df, "id", "stored_copies", "differing_columns") == [
        ("a", 2, []),
        ("b", 2, ["transaction_date"]),
    ]


def test_load_audit_counts_each_row_under_first_failed_rule():
    uploads_df = upload_rows(
        make_upload(1, sent("a"), sent(""), name="undated.csv"),
        make_upload(
            2, sent("a"), sent("a"), sent("old"), sent("old"), sent("b", quantity="x")
        ),
        make_upload(3, sent("a"), sent("b"), sent("old")),
        make_upload(4, sent("a"), sent("c"), minute=2),
    )
    assert collect_rows(
        uploads.build_load_audit(uploads_df, transactions(make_transaction("old")))
    ) == [
        (1, 2, 2, 0, 0, 0, 0, 0),
        (2, 5, 0, 1, 4, 0, 0, 0),
        (3, 3, 0, 0, 0, 1, 1, 1),
        (4, 2, 0, 0, 0, 0, 0, 2),
    ]
