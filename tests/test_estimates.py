"""Test that sketches and samples stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from tests.builders import collect_rows
from tillbook.queries import loading, quality
from tillbook.sources.datasets import read_dataset, read_stored


@pytest.fixture
def stored(spark, any_data_dir):
    return read_stored(spark, any_data_dir).collect()


def test_approx_distinct_counts_are_within_tolerance(spark, any_data_dir, stored):
    groups = defaultdict(list, {("total", None): stored})
    for row in stored:
        groups[
            "month", row.transaction_date and row.transaction_date.replace(day=1)
        ].append(row)
    estimates = quality.approx_distinct_counts(spark, any_data_dir).collect()

    assert Counter(row[:2] for row in estimates) == dict.fromkeys(groups, 1)
    for level, month, row_count, id_count, product_count in estimates:
        rows = groups[level, month]
        assert row_count == len(rows)
        assert id_count == pytest.approx(
            len({row.id for row in rows} - {None}), rel=0.03
        )
        assert product_count == pytest.approx(
            len({row.name for row in rows} - {None}), rel=0.03
        )


def test_approx_amount_quantiles_are_within_rank_error(spark, any_data_dir, stored):
    groups = defaultdict(list)
    for row in stored:
        if row.category in ("SELL", "BUY") and None not in (
            row.name,
            row.amount_inc_tax,
        ):
            groups[row.name, row.category].append(row.amount_inc_tax)
    estimates = quality.approx_amount_quantiles(spark, any_data_dir).collect()

    assert Counter(row[:2] for row in estimates) == dict.fromkeys(groups, 1)
    for name, category, row_count, *quantiles in estimates:
        amounts = groups[name, category]
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for rank, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / row_count <= rank + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / row_count
                >= rank - 0.005
            )


def test_approx_frequent_products_match_exact_counts(spark, any_data_dir, stored):
    counts = Counter(row.name for row in stored if row.name is not None)
    total = counts.total()
    expected = [
        (name, count, total) for name, count in counts.items() if count * 200 >= total
    ]
    assert collect_rows(
        quality.approx_frequent_products(spark, any_data_dir)
    ) == sorted(expected)


def test_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, any_data_dir, stored
):
    incoming = read_dataset(spark, any_data_dir, "load_batches").collect()
    screened = loading.approx_known_id_screen(spark, any_data_dir).collect()
    rows_with_id = [row[:3] for row in incoming if row.id is not None]
    assert sorted(row[:3] for row in screened) == sorted(rows_with_id)

    stored_ids = {row.id for row in stored}
    results = {(row.id, row.maybe_stored) for row in screened}
    assert len(results) == len(dict(results))
    assert all(maybe_stored is True for id, maybe_stored in results if id in stored_ids)
    new_id_flags = [
        maybe_stored for id, maybe_stored in results if id not in stored_ids
    ]
    assert sum(new_id_flags) <= 5 + 0.01 * len(new_id_flags)


def test_audit_sample_is_stratified_by_day_and_unbiased(spark, any_data_dir, stored):
    sample = quality.audit_sample(spark, any_data_dir).collect()
    daily_counts = Counter(row.transaction_date for row in stored)
    expected_sizes = {
        (date, count): min(count, 5) for date, count in daily_counts.items()
    }
    assert Counter(row[-2:] for row in sample) == expected_sizes
    assert Counter(row[:-1] for row in sample) <= Counter(map(tuple, stored))

    sale_dates = [row.transaction_date for row in stored if row.category == "SELL"]
    inclusion_probs = [min(5 / daily_counts[date], 1) for date in sale_dates]
    sampled_sales = sum(row.category == "SELL" for row in sample)
    assert abs(sampled_sales - sum(inclusion_probs)) <= 4 * sum(inclusion_probs) ** 0.5
