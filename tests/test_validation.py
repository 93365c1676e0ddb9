import pytest

from tests.builders import (
    make_df,
    to_money,
    collect_rows,
    sent,
    make_upload,
    upload_rows,
    collect_values,
)
from tillbook.operators.dedup import drop_duplicate_ids
from tillbook.operators.validation import get_rejected_rows, get_valid_rows, validate
from tillbook.queries.uploads import clean_typed_rows
from tillbook.schema import CLEAN_SCHEMA, RAW_UPLOAD_SCHEMA, ColumnError

pytestmark = pytest.mark.usefixtures("spark")


def validate_rows(*rows):
    return validate(make_df(rows, RAW_UPLOAD_SCHEMA))


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("amount_inc_tax"),
        lambda df: df.selectExpr("*", "'' AS note"),
        lambda df: df.withColumnRenamed("id", "ID"),
    ],
)
def test_column_mismatch_in_stored_upload_rows_raises(spark, tmp_path, change):
    change(upload_rows(make_upload(1, sent()))).write.parquet(
        str(tmp_path / "upload_rows.parquet")
    )
    with pytest.raises(ColumnError):
        clean_typed_rows(spark, tmp_path)


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.select(),
        lambda df: df.drop("id"),
        lambda df: df.selectExpr("*", "1 AS till"),
        lambda df: df.select("*", "id"),
        lambda df: df.withColumnRenamed("id", "ID"),
    ],
    ids=["no columns", "one lacking", "one extra", "one doubled", "other case"],
)
def test_validate_requires_exact_upload_columns(change):
    with pytest.raises(ColumnError):
        validate(change(make_df([sent()], RAW_UPLOAD_SCHEMA)))


def test_empty_input_returns_empty_output_with_clean_schema():
    assert get_valid_rows(validate_rows()).dtypes == make_df([], CLEAN_SCHEMA).dtypes
    assert (
        get_valid_rows(validate_rows()).isEmpty()
        and get_rejected_rows(validate_rows()).isEmpty()
    )


def test_validate_accepts_reordered_and_typed_columns():
    schema = (
        "amount_inc_tax double, amount_excl_tax double, quantity int, description string, "
        "category int, id bigint"
    )
    valid_df = get_valid_rows(
        validate(make_df([(12.5, float("nan"), 4, "Tea", 10, 7)], schema))
    )
    assert collect_rows(valid_df) == [("7", "10", "Tea", 4, None, to_money(12.5))]


def test_strings_are_preserved_and_empty_strings_become_null():
    valid_df = get_valid_rows(
        validate_rows(sent("007", "NA", " Tea "), sent(" ", "", "", "-2", "", "n/a"))
    )
    assert collect_rows(valid_df) == [
        (" ", None, None, -2, None, None),
        ("007", "NA", " Tea ", 1, to_money(10), to_money(12)),
    ]


def test_rejected_rows_keep_raw_values_and_first_failure_reason():
    reason_by_row = {
        sent(None, quantity="x"): "missing_id",
        sent(""): "missing_id",
        sent("b", quantity="", net="x"): "bad_quantity",
        sent("c", "", net="ERROR", amount="x"): "bad_amount_excl_tax",
        sent("d", amount=" 1e17"): "bad_amount_inc_tax",
    }
    validated_df = validate_rows(sent("good"), *reason_by_row)
    assert collect_rows(get_rejected_rows(validated_df)) == [
        (*row, reason) for row, reason in reason_by_row.items()
    ]
    assert collect_values(get_valid_rows(validated_df), "id") == ["good"]


def test_drops_all_valid_rows_with_duplicate_id_within_upload():
    uploads_df = upload_rows(
        make_upload(
            1, sent("twice"), sent("twice"), sent("fixed", quantity="x"), sent("fixed")
        ),
        make_upload(2, sent("twice"), sent("a"), sent("A")),
    )
    deduplicated_df = drop_duplicate_ids(get_valid_rows(validate(uploads_df)))
    assert collect_rows(deduplicated_df, "upload_id", "id") == [
        (1, "fixed"),
        (2, "A"),
        (2, "a"),
        (2, "twice"),
    ]
