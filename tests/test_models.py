"""Evaluate the models on held-out data against simple baselines."""

import datetime
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_tables
from tests.builders import (
    batches,
    day,
    collect_rows,
    sent,
    make_transaction,
    transactions,
    make_upload,
    upload_rows,
    collect_values,
)
from tests.comparing import assert_same_rows
from tillbook.models import demand, line_amounts, unusual_uploads, weekday_segments
from tillbook.queries import predictions
from tillbook.queries.defaults import FORECAST_START
from tillbook.sources.datasets import read_dataset, read_stored

pytestmark = pytest.mark.usefixtures("spark")
parametrize_scale_factors = pytest.mark.parametrize(
    "scale", ["sf0.001", "sf0.01", "sf0.1"]
)


def units_sold(stored_df) -> Counter:
    units = Counter()
    for row in stored_df.filter("category = 'SELL' AND quantity > 0").collect():
        if row.name is not None and row.transaction_date:
            units[row.name, row.transaction_date] += row.quantity
    return units


def test_forecast_covers_two_weeks_for_each_previously_sold_product(
    spark, any_data_dir
):
    units = units_sold(read_stored(spark, any_data_dir))
    products = {name for name, date in units if date < FORECAST_START}
    forecasts = predictions.forecast_product_units(spark, any_data_dir).collect()
    expected = [
        (name, day(n), units[name, day(n)]) for name in products for n in range(1, 15)
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)


@parametrize_scale_factors
@pytest.mark.parametrize("start", [FORECAST_START, datetime.date(2021, 6, 9)])
def test_forecast_is_competitive_with_moving_average_baselines(
    spark, data_root, scale, start
):
    stored_df = read_stored(spark, data_root / scale)
    units, errors = units_sold(stored_df), Counter()
    lookback_dates = [start - datetime.timedelta(lag) for lag in range(1, 57)]
    for name, date, actual, forecast in demand.backtest(stored_df, start).collect():
        same_weekday = [d for d in lookback_dates if d.weekday() == date.weekday()]
        errors["model"] += (actual - forecast) ** 2
        for baseline, days in (("flat", lookback_dates), ("weekday", same_weekday)):
            errors[baseline] += (
                actual - sum(units[name, d] for d in days) / len(days)
            ) ** 2
    assert errors["model"] <= 1.1 * min(errors["flat"], errors["weekday"])


def test_future_sales_do_not_leak_into_forecast():
    history = [make_transaction(on=-n, quantity=1 + n % 7) for n in range(70)]
    without_future, with_future = (
        demand.forecast(transactions(*rows), day(1)).collect()
        for rows in (
            history,
            [
                *history,
                make_transaction(on=1, quantity=500),
                make_transaction(name="New", on=2),
            ],
        )
    )
    assert_same_rows(with_future, without_future)
    assert sum(row.forecast_units for row in without_future) == pytest.approx(2 * 28)


def test_forecast_ignores_outlier_but_captures_weekly_seasonality():
    seasonal_sales = [
        make_transaction(on=-n, quantity=500 if n % 7 == 0 else 10) for n in range(364)
    ]
    history_df = transactions(
        *seasonal_sales, make_transaction(on=-200, quantity=10**9)
    )
    forecasts = dict(
        collect_rows(
            demand.forecast(history_df, day(1)), "forecast_date", "forecast_units"
        )
    )
    assert (
        forecasts.pop(day(7)) == forecasts.pop(day(14)) == pytest.approx(500, rel=0.1)
    )
    assert max(forecasts.values()) < 50


def test_every_incoming_trade_gets_an_estimate(spark, any_data_dir):
    incoming_df = read_dataset(spark, any_data_dir, "load_batches")
    trades_df = incoming_df.filter("category IN ('SELL', 'BUY') AND quantity > 0")
    estimates = collect_rows(predictions.estimate_line_amounts(spark, any_data_dir))
    assert [row[:3] for row in estimates] == collect_rows(
        trades_df, "batch_id", "row_no", "amount_inc_tax"
    )
    assert all(math.isfinite(row[3]) for row in estimates)


@parametrize_scale_factors
def test_estimated_amounts_outperform_historical_median_baseline(
    spark, data_root, scale
):
    predicate = "category IN ('SELL', 'BUY') AND quantity > 0 AND amount_inc_tax > 0"
    predicate += " AND name IS NOT NULL"
    unit_prices = defaultdict(list)
    for row in read_stored(spark, data_root / scale).filter(predicate).collect():
        unit_prices[row.name, row.category].append(
            float(row.amount_inc_tax) / row.quantity
        )
    medians = {
        key: statistics.median_low(prices) for key, prices in unit_prices.items()
    }
    estimates_df = predictions.estimate_line_amounts(spark, data_root / scale).drop(
        "amount_inc_tax"
    )
    incoming_df = read_dataset(spark, data_root / scale, "load_batches").filter(
        predicate
    )

    model_error = baseline_error = 0
    for row in incoming_df.join(estimates_df, ["batch_id", "row_no"]).collect():
        if median := medians.get((row.name, row.category)):
            model_error += min(
                abs(row.estimated_inc_tax / float(row.amount_inc_tax) - 1), 1
            )
            baseline_error += min(
                abs(median * row.quantity / float(row.amount_inc_tax) - 1), 1
            )
    assert model_error < baseline_error


def test_estimate_uses_point_in_time_price_and_ignores_data_entry_error():
    amounts = {1: 10, 70: 12, 100: 1200}
    history_df = transactions(
        *(
            make_transaction(on=day_no, amount=amount)
            for day_no, amount in amounts.items()
        )
    )
    dates = ["2021-06-01", "2022-02-20", "2022-03-01", "2022-04-20", None]
    incoming_df = batches(*((1, "a", date) for date in dates))
    prices = line_amounts.fit(history_df)
    estimates_df = line_amounts.estimate(incoming_df, prices)
    expected = [10, 10, 12, 12, 12]
    assert collect_rows(estimates_df, "row_no", "estimated_inc_tax") == list(
        enumerate(expected)
    )
    unseen_product_df = line_amounts.estimate(
        incoming_df.withColumn("name", F.lit("New")), prices
    )
    assert 10 < unseen_product_df.first().estimated_inc_tax < 12


def test_products_are_assigned_to_nearest_centroid(spark, any_data_dir):
    weekday_counts = defaultdict(lambda: np.zeros(7))
    for row in read_stored(spark, any_data_dir).filter("category = 'SELL'").collect():
        if row.name is not None and row.transaction_date:
            weekday_counts[row.name][row.transaction_date.weekday()] += 1
    rows = predictions.segment_products_by_weekday(spark, any_data_dir).collect()
    sales = [
        (name, counts.sum())
        for name, counts in weekday_counts.items()
        if counts.sum() >= 20
    ]
    assert sorted(row[:2] for row in rows) == sorted(sales)

    profiles = np.array([weekday_counts[row.name] / row.sell_rows for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(min(4, len(set(map(tuple, profiles))))))
    centroids = np.array(
        [profiles[segments == n].mean(axis=0) for n in sorted(set(segments))]
    )
    misassigned_count = 0
    for row, profile in zip(rows, profiles):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert row.distance == pytest.approx(distances[row.segment])
        misassigned_count += distances.argmin() != row.segment
    assert misassigned_count <= 0.05 * len(rows)


def test_segments_are_independent_of_row_order(spark, data_root):
    stored_df = read_stored(spark, data_root / "sf0.01")
    original, repartitioned = (
        collect_rows(weekday_segments.segment_products(df), "name", "segment")
        for df in (stored_df, stored_df.repartition(5, "id"))
    )
    assert original == repartitioned


def test_four_distinct_profiles_yield_four_segments_despite_skew():
    rows = [make_transaction(name=str(n), on=min(n, 3)) for n in range(200)]
    segments_df = weekday_segments.segment_products(transactions(*rows), min_sales=1)
    assert collect_values(segments_df.groupBy("segment").count(), "count") == [
        1,
        1,
        1,
        197,
    ]


def test_injected_anomalies_rank_first_with_expected_signal(spark, tmp_path):
    """The shops, products and upload anomalies in this test are synthetic."""
    rng = random.Random(0)
    prices = {f"product {n}": 2 + n % 5 for n in range(40)}
    catalogs = {"bakery": list(prices)[:20], "kiosk": list(prices)[20:]}
    sizes = {"bakery": 30, "kiosk": 300}

    def generate_upload(
        upload_id, shop, size=None, products=None, price_factor=1, quantities="12"
    ):
        rows = []
        for _ in range(int((size or sizes[shop]) * rng.uniform(0.8, 1.2))):
            name = rng.choice(products or catalogs[shop])
            quantity = rng.choice(quantities)
            amount = prices[name] * price_factor * (2 if quantity == "2" else 1)
            rows.append(sent(name=name, quantity=quantity, amount=str(amount)))
        return make_upload(upload_id, *rows, name=f"{shop}_15_01_2022.csv")

    baseline_uploads = [
        generate_upload(n, rng.choice(list(catalogs))) for n in range(1, 81)
    ]
    new_uploads = [
        generate_upload(101, "bakery", size=sizes["kiosk"]),
        generate_upload(102, "bakery", products=catalogs["kiosk"]),
        generate_upload(103, "kiosk", price_factor=100),
        generate_upload(104, "kiosk", quantities="12?"),
        *(generate_upload(n, rng.choice(list(catalogs))) for n in range(105, 125)),
        generate_upload(125, "newcomer", size=100, products=list(prices)),
    ]
    history = [make_transaction(name=name, amount=prices[name]) for name in prices]
    write_tables(
        tmp_path,
        {
            "stored_transactions": history,
            "upload_rows": sum(baseline_uploads + new_uploads, []),
        },
    )
    ranked_df = predictions.detect_unusual_uploads(spark, tmp_path)

    assert collect_values(ranked_df, "review_rank") == list(
        range(1, len(baseline_uploads + new_uploads) + 1)
    )
    top_signals = dict(
        collect_rows(ranked_df.filter("review_rank <= 4"), "upload_id", "main_signal")
    )
    assert top_signals.pop(103) in ("amount_level", "price_deviation")
    assert top_signals == {101: "size", 102: "product_mix", 104: "rejected_share"}


@pytest.mark.usefixtures("spark")
def test_upload_is_excluded_from_its_own_baseline():
    uploads_df = upload_rows(
        *(make_upload(n, sent()) for n in range(9)),
        make_upload(9, *[sent()] * 99, name="x"),
    )
    signals_df = unusual_uploads.compute_upload_signals(
        uploads_df, transactions(make_transaction())
    )
    ranked_df = unusual_uploads.rank_uploads(
        signals_df, unusual_uploads.build_sender_profiles(signals_df)
    )
    top_ranked_df = ranked_df.filter("review_rank = 1")
    assert collect_rows(top_ranked_df, "upload_id", "main_signal", "usual") == [
        (9, "size", 0)
    ]


def test_every_upload_is_ranked_by_score(spark, any_data_dir):
    ranked = predictions.detect_unusual_uploads(spark, any_data_dir).collect()
    upload_ids_df = (
        read_dataset(spark, any_data_dir, "upload_rows").select("upload_id").distinct()
    )
    assert sorted(row.upload_id for row in ranked) == collect_values(
        upload_ids_df, "upload_id"
    )
    scores = sorted((row.score for row in ranked), reverse=True)
    assert all(row.review_rank == scores.index(row.score) + 1 for row in ranked)
