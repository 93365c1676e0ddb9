"""The results among `tillbook.queries.loading` that SQL can state, in DuckDB's dialect."""

from tillbook.queries.common_sql import (
    MONTH,
    PARSED_DATE,
    TRANSACTION_SELECT_LIST,
    half_even_cents,
)
from tillbook.schema import TRANSACTION_COLUMNS

_IS_NEW = "NOT EXISTS (SELECT 1 FROM stored_transactions s WHERE s.id IS NOT DISTINCT FROM b.id)"
_COLUMN_MATCH_EXPRS = {
    name: f"b.{name} IS NOT DISTINCT FROM s.{name}" for name in TRANSACTION_COLUMNS[1:]
}
_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN NOT bool_or({match_expr}) THEN '{name}' END"
    for name, match_expr in _COLUMN_MATCH_EXPRS.items()
)

UNSEEN_BATCH_ROWS = f"SELECT batch_id, row_no, {TRANSACTION_SELECT_LIST} FROM load_batches b WHERE {_IS_NEW}"

CHECK_REQUIRED_DATES = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (is_new AND day IS NULL) AS undated_new_rows, undated_new_rows = 0 AS accepted
FROM (SELECT batch_id, {_IS_NEW} AS is_new, {PARSED_DATE} AS day FROM load_batches b)
GROUP BY batch_id
"""

CONFLICTING_RESENDS = f"""
SELECT batch_id, row_no, id, count(*) AS stored_copies,
    list_filter([{_COLUMN_DIFF_EXPRS}], lambda c: c IS NOT NULL) AS differing_columns
FROM (SELECT * REPLACE ({PARSED_DATE} AS transaction_date) FROM load_batches) b
JOIN stored_transactions s USING (id)
GROUP BY batch_id, row_no, id
HAVING NOT bool_or({" AND ".join(_COLUMN_MATCH_EXPRS.values())})
"""

IMPORT_LEGACY_HISTORY = f"""
SELECT id, nullif(category, 'nan') AS category, nullif(name, 'nan') AS name, quantity,
    {half_even_cents("excl")} AS amount_excl_tax, {half_even_cents("inc")} AS amount_inc_tax,
    day AS transaction_date
FROM (
    SELECT *, {PARSED_DATE} AS day,
        try_cast(amount_excl_tax::VARCHAR AS DECIMAL(38, 20)) AS excl,
        try_cast(amount_inc_tax::VARCHAR AS DECIMAL(38, 20)) AS inc
    FROM legacy_transactions b WHERE {_IS_NEW}
)
WHERE day IS NOT NULL
"""

COMPACT_HISTORY_BY_MONTH = f"""
SELECT {MONTH} AS month_start, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    coalesce(sum(amount_excl_tax), 0) AS total_excl_tax,
    coalesce(sum(amount_inc_tax), 0) AS total_inc_tax
FROM stored_transactions GROUP BY month_start
"""
