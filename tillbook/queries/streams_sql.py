"""The final results of `tillbook.queries.streams`, stated as batch queries in DuckDB SQL."""

from tillbook.queries.common_sql import (
    INGEST_CTES,
    LOAD_CTES,
    TRANSACTION_SELECT_LIST,
    build_running_balances_sql,
    build_validation_ctes,
)

INGEST_UPLOADS_STREAM = (
    f"WITH {INGEST_CTES} SELECT {TRANSACTION_SELECT_LIST} FROM added"
)

# An upload's arrival time is the earliest `uploaded_at` among its rows.
_ROWS_WITH_UPLOAD_ARRIVAL = """(
    SELECT * REPLACE (min(uploaded_at) OVER (PARTITION BY upload_id) AS uploaded_at)
    FROM upload_rows
)"""

STREAM_DAILY_TOTALS = f"""
WITH {build_validation_ctes(_ROWS_WITH_UPLOAD_ARRIVAL)}, {LOAD_CTES}
SELECT transaction_date, count(*) AS row_count, coalesce(sum(amount_inc_tax), 0) AS total_inc_tax,
    coalesce(sum(amount_inc_tax) FILTER (category = 'SELL'), 0) AS sell_total
FROM added GROUP BY transaction_date
"""

STREAM_RUNNING_BALANCE = build_running_balances_sql("stored_transactions")

STREAM_REJECTION_MONITOR = f"""
WITH {build_validation_ctes("upload_rows")}
SELECT uploaded_at::DATE AS upload_date, hour(uploaded_at)::INT AS upload_hour,
    count(*) AS rows_read, count(reason) AS rows_rejected,
    count(reason) / count(*) AS rejected_share
FROM judged GROUP BY ALL
"""

STREAM_RESENT_ID_ALERTS = """
SELECT id, count(DISTINCT upload_id) AS upload_count, count(*) AS row_count,
    first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id,
    last(upload_id ORDER BY uploaded_at, upload_id) AS last_upload_id
FROM upload_rows WHERE id <> '' GROUP BY id HAVING upload_count > 1
"""
