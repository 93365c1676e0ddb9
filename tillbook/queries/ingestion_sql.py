"""The results of `tillbook.queries.ingestion`, stated in DuckDB SQL."""

from tillbook.queries.common_sql import (
    FILE_DATE,
    FIRST_ARRIVAL_CTES,
    INGEST_CTES,
    LOAD_CTES,
    REQUIRED_COLUMNS_LITERAL,
    TRANSACTION_SELECT_LIST,
    build_parsing_ctes,
    build_running_balances_sql,
    build_validation_ctes,
)
from tillbook.queries.defaults import DAY, PRODUCT

_ARCHIVED_CTE = f"""
archived AS (
    SELECT *, {FILE_DATE} AS day FROM landing_files
    WHERE ends_with(file_name, '.csv') AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

INGEST_UPLOADS = f"WITH {INGEST_CTES} SELECT * FROM loaded"

INGEST_FOLDER_RUNS = f"""
WITH sole_files AS (
    SELECT * FROM landing_files WHERE ends_with(file_name, '.csv')
    QUALIFY count(*) OVER (PARTITION BY folder) = 1
), {build_parsing_ctes("sole_files")}, {build_validation_ctes("records")}, {LOAD_CTES}, folders AS (
    SELECT folder, count(*) FILTER (ends_with(file_name, '.csv')) AS csv_files
    FROM landing_files GROUP BY folder
)
SELECT folder, csv_files,
    CASE
        WHEN csv_files = 0 THEN 'no_file'
        WHEN csv_files > 1 THEN 'several_files'
        WHEN {FILE_DATE} IS NULL THEN 'no_date'
        WHEN header IS NULL THEN 'empty_file'
        WHEN list_sort(header) <> list_sort({REQUIRED_COLUMNS_LITERAL}) THEN 'wrong_columns'
        ELSE 'loaded'
    END AS outcome,
    (SELECT count(*) FROM added WHERE added.upload_id = files.upload_id) AS rows_added
FROM folders LEFT JOIN files USING (folder)
"""

INGEST_AND_ANSWER_QUESTIONS = f"""
WITH {INGEST_CTES}, days AS (SELECT * FROM ({build_running_balances_sql("loaded")}) WHERE name = '{PRODUCT}')
SELECT 'count_on_date' AS question, DATE '{DAY}' AS transaction_date,
    count(*)::DECIMAL(38, 2) AS answer
FROM loaded WHERE loaded.transaction_date = DATE '{DAY}'
UNION ALL
SELECT 'sell_total', NULL, coalesce(sum(amount_inc_tax), 0) FROM loaded WHERE category = 'SELL'
UNION ALL SELECT 'balance', transaction_date, balance FROM days
UNION ALL SELECT 'cumulated_balance', transaction_date, cumulated_balance FROM days
"""

ARCHIVE_RAW_UPLOADS = f"""
WITH {_ARCHIVED_CTE}
SELECT file_name, year(day)::INT AS file_year, month(day)::INT AS file_month,
    day(day)::INT AS file_day, upload_id, file_text
FROM archived
"""

RESTORE_ARCHIVED_FILES = f"""
WITH {_ARCHIVED_CTE}
SELECT strftime(day, '%Y/%m/%d') AS folder, file_name, strlen(file_text) AS size_bytes,
    sha256(file_text) AS sha256
FROM archived
"""

TRANSFORM_UPLOADS = f"""
WITH {build_parsing_ctes("landing_files")}, {build_validation_ctes("records")}, {FIRST_ARRIVAL_CTES}
SELECT upload_id, {TRANSACTION_SELECT_LIST} FROM transformed
"""

REBUILD_FROM_ARCHIVE = f"""
WITH {_ARCHIVED_CTE}, {build_parsing_ctes("archived")}, {build_validation_ctes("records")}, {FIRST_ARRIVAL_CTES}
SELECT {TRANSACTION_SELECT_LIST} FROM first_arrivals
"""

REBUILD_FROM_ALL_UPLOADS = (
    f"WITH {INGEST_CTES} SELECT {TRANSACTION_SELECT_LIST} FROM added"
)

REFRESH_DAILY_BALANCES = f"""
WITH {INGEST_CTES}, saved AS ({build_running_balances_sql("stored_transactions")}), changed AS (
    ({build_running_balances_sql("loaded")}) EXCEPT SELECT * FROM saved
)
SELECT changed.*, CASE WHEN saved.name IS NULL THEN 'insert' ELSE 'update' END AS change_kind
FROM changed LEFT JOIN saved
    ON saved.name = changed.name
    AND saved.transaction_date IS NOT DISTINCT FROM changed.transaction_date
"""
