"""The results of `tillbook.queries.history`, stated in DuckDB SQL."""

from tillbook.queries.common_sql import MONTH, SIGNED_AMOUNT, build_running_balances_sql
from tillbook.queries.defaults import DAY, PRODUCT

COUNT_TRANSACTIONS = "SELECT count(*) AS row_count FROM stored_transactions"

COUNT_TRANSACTIONS_ON_DATE = (
    f"{COUNT_TRANSACTIONS} WHERE transaction_date = DATE '{DAY}'"
)

TOTAL_AMOUNT_INC_TAX = """
SELECT coalesce(sum(amount_inc_tax), 0) AS total_inc_tax FROM stored_transactions
"""

TOTAL_SELL_AMOUNT = """
SELECT coalesce(sum(amount_inc_tax), 0) AS sell_total
FROM stored_transactions WHERE category = 'SELL'
"""

RUNNING_BALANCE_ALL_PRODUCTS = build_running_balances_sql("stored_transactions")

PRODUCT_DAILY_BALANCE = f"""
SELECT transaction_date, sum({SIGNED_AMOUNT}) AS balance
FROM stored_transactions WHERE name = '{PRODUCT}'
GROUP BY ALL ORDER BY transaction_date NULLS FIRST
"""

PRODUCT_RUNNING_BALANCE = f"""
SELECT transaction_date, balance, cumulated_balance
FROM ({RUNNING_BALANCE_ALL_PRODUCTS}) WHERE name = '{PRODUCT}'
ORDER BY transaction_date NULLS FIRST
"""

PRODUCT_SIGNED_LEDGER = f"""
SELECT id, transaction_date, category, quantity, {SIGNED_AMOUNT} AS signed_amount
FROM stored_transactions WHERE name = '{PRODUCT}'
"""

DAILY_TOTALS = f"""
SELECT *, CASE WHEN balance IS NOT NULL THEN
    sum(balance) OVER (ORDER BY transaction_date NULLS FIRST)
END AS cumulated_balance
FROM (
    SELECT transaction_date, count(*) AS row_count,
        coalesce(sum(amount_inc_tax), 0) AS total_inc_tax,
        coalesce(sum(amount_inc_tax) FILTER (category = 'SELL'), 0) AS sell_total,
        coalesce(sum(amount_inc_tax) FILTER (category = 'BUY'), 0) AS buy_total,
        sum({SIGNED_AMOUNT}) AS balance
    FROM stored_transactions GROUP BY ALL
)
"""

BALANCE_ROLLUP = f"""
SELECT ['product_month', 'product', 'month', 'total'][grouping(name, month_start) + 1]
        AS grouping_level,
    name, month_start, count(*) AS row_count, sum({SIGNED_AMOUNT}) AS balance
FROM (SELECT *, {MONTH} AS month_start FROM stored_transactions)
GROUP BY CUBE (name, month_start) HAVING count(*) > 0
"""

CALENDAR_BALANCE_SERIES = f"""
WITH active AS (
    SELECT name, transaction_date AS calendar_date, count(*) AS n, sum({SIGNED_AMOUNT}) AS amount
    FROM stored_transactions WHERE name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT name,
        unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM active GROUP BY name
), days AS (
    SELECT name, calendar_date, coalesce(n, 0) AS row_count, coalesce(amount, 0) AS balance
    FROM calendar LEFT JOIN active USING (name, calendar_date)
)
SELECT *,
    sum(balance) OVER (PARTITION BY name ORDER BY calendar_date ROWS 6 PRECEDING) AS week_balance,
    sum(balance) OVER (PARTITION BY name ORDER BY calendar_date) AS cumulated_balance
FROM days
"""

TOP_PRODUCTS_BY_MONTH = f"""
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY sell_total DESC, name)::INT AS sales_rank,
    name, sell_total,
    sell_total / nullif(sum(sell_total) OVER (PARTITION BY month_start), 0) AS month_share
FROM (
    SELECT {MONTH} AS month_start, name, sum(amount_inc_tax) AS sell_total
    FROM stored_transactions
    WHERE category = 'SELL' AND name IS NOT NULL AND transaction_date IS NOT NULL
        AND amount_inc_tax IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

ANSWER_REPORT_REQUESTS = f"""
WITH days AS (
    SELECT name, transaction_date AS day, count(*) AS n, sum({SIGNED_AMOUNT}) AS amount
    FROM stored_transactions GROUP BY ALL
), asked AS (
    SELECT request_id, coalesce(product_name, '{PRODUCT}') AS product, transaction_date
    FROM report_requests
)
SELECT request_id,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM days WHERE day = transaction_date) AS date_row_count,
    (SELECT amount FROM days WHERE name = product AND day = transaction_date) AS balance,
    (
        SELECT sum(amount) FROM days
        WHERE name = product AND coalesce(day, transaction_date) <= transaction_date
    ) AS balance_to_date
FROM asked
"""

TAX_RATE_AUDIT = """
SELECT *, amount_inc_tax - expected_inc_tax AS difference
FROM (
    SELECT id, name, transaction_date, amount_excl_tax, amount_inc_tax,
        round(amount_excl_tax::DECIMAL(30, 2) * 1.2, 2)::DECIMAL(38, 2) AS expected_inc_tax
    FROM stored_transactions
)
WHERE amount_inc_tax <> expected_inc_tax
"""

MONTHLY_TAX_DUE = f"""
SELECT {MONTH} AS month_start,
    coalesce(sum(tax) FILTER (category = 'SELL'), 0) AS tax_collected,
    coalesce(sum(tax) FILTER (category = 'BUY'), 0) AS tax_paid,
    tax_collected - tax_paid AS tax_due,
    count(*) FILTER (tax IS NULL) AS rows_without_tax
FROM (SELECT *, amount_inc_tax::DECIMAL(38, 2) - amount_excl_tax AS tax FROM stored_transactions)
WHERE category IN ('SELL', 'BUY')
GROUP BY month_start
"""
