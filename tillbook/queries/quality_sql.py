"""The exact results among `tillbook.queries.quality`, stated in DuckDB SQL."""

from tillbook.queries.common_sql import PARSED_DATE, TRANSACTION_SELECT_LIST

DAILY_QUALITY_REPORT = """
SELECT transaction_date, count(*) AS row_count,
    count(*) FILTER (no_id) AS missing_id,
    count(*) FILTER (no_name) AS missing_name,
    count(*) FILTER (other) AS other_category,
    count(*) FILTER (amount_inc_tax IS NULL) AS missing_amount,
    count(*) FILTER (no_id OR no_name OR other OR amount_inc_tax IS NULL) AS flawed_rows,
    coalesce(sum(amount_inc_tax) FILTER (other), 0) AS other_category_total
FROM (
    SELECT *, coalesce(id, '') = '' AS no_id, coalesce(name, '') = '' AS no_name,
        coalesce(category, '') NOT IN ('SELL', 'BUY') AS other
    FROM stored_transactions
)
GROUP BY transaction_date
"""

REPEATED_STORED_IDS = f"""
SELECT id, count(*) AS copies, count(DISTINCT ({TRANSACTION_SELECT_LIST})) AS distinct_rows,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    coalesce(sum(amount_inc_tax), 0) AS total_inc_tax
FROM stored_transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

PRODUCT_NAME_VARIANTS = r"""
SELECT name,
    first(name) OVER (PARTITION BY folded ORDER BY row_count DESC, name) AS usual_name,
    row_count
FROM (
    SELECT name, count(*) AS row_count,
        trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')
            AS folded
    FROM stored_transactions WHERE name IS NOT NULL GROUP BY name
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

RECONCILE_LEGACY_HISTORY = f"""
WITH sides AS (
    SELECT {PARSED_DATE} AS transaction_date, id, true AS old FROM legacy_transactions
    UNION ALL SELECT transaction_date, id, false FROM stored_transactions
), counts AS (
    SELECT transaction_date, count(*) FILTER (old) AS legacy_rows,
        count(*) FILTER (NOT old) AS stored_rows, count(DISTINCT id) AS ids,
        count(DISTINCT id) FILTER (old) AS legacy_ids,
        count(DISTINCT id) FILTER (NOT old) AS stored_ids
    FROM sides GROUP BY transaction_date
)
SELECT transaction_date, legacy_rows, stored_rows, legacy_ids + stored_ids - ids AS ids_in_both,
    ids - stored_ids AS ids_only_legacy, ids - legacy_ids AS ids_only_stored
FROM counts
"""
