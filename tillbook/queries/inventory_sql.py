"""The results of `tillbook.queries.inventory`, stated in DuckDB SQL."""

_MOVEMENTS = """
    SELECT name, transaction_date,
        coalesce(sum(quantity) FILTER (category = 'BUY'), 0)::BIGINT AS units_bought,
        coalesce(sum(quantity) FILTER (category = 'SELL'), 0)::BIGINT AS units_sold,
        sum(amount_excl_tax) FILTER (category = 'BUY') AS spent,
        sum(amount_excl_tax) FILTER (category = 'SELL') AS revenue
    FROM stored_transactions
    WHERE category IN ('BUY', 'SELL') AND name IS NOT NULL AND transaction_date IS NOT NULL
        AND {condition}
    GROUP BY ALL
"""
_PRICED_MOVEMENTS = _MOVEMENTS.format(
    condition="quantity > 0 AND amount_excl_tax IS NOT NULL"
)

_UNIT_PRICES = """
    SELECT *, ((whole + (2 * rest > quantity OR (2 * rest = quantity AND whole % 2 = 1))::INT)
        * 0.01)::DECIMAL(18, 2) AS unit_price
    FROM (
        SELECT *, (amount_excl_tax::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
            cents // quantity AS whole, cents % quantity AS rest
        FROM stored_transactions
        WHERE category IN ('SELL', 'BUY') AND name IS NOT NULL AND quantity > 0
            AND amount_excl_tax > 0
    )
"""

STOCK_POSITION = f"""
SELECT name, transaction_date, units_bought, units_sold,
    sum(units_bought - units_sold) OVER (PARTITION BY name ORDER BY transaction_date)::BIGINT
        AS stock
FROM ({_MOVEMENTS.format(condition="quantity IS NOT NULL")})
"""

NEGATIVE_STOCK_SPELLS = f"""
SELECT name, min(transaction_date) AS start_date, recovered_date, count(*) AS active_days,
    min(stock) AS lowest_stock
FROM (
    SELECT *, min(transaction_date) FILTER (stock >= 0)
        OVER (PARTITION BY name ORDER BY transaction_date DESC) AS recovered_date
    FROM ({STOCK_POSITION})
)
WHERE stock < 0 GROUP BY name, recovered_date
"""

FIFO_COST_OF_SALES = f"""
WITH days AS (
    SELECT *, sum(units_bought) OVER so_far AS last_bought, sum(units_sold) OVER so_far AS last_sold
    FROM ({_PRICED_MOVEMENTS})
    WINDOW so_far AS (PARTITION BY name ORDER BY transaction_date)
), matched AS (
    SELECT s.name, s.transaction_date, s.units_sold, s.revenue,
        b.spent::DOUBLE / b.units_bought AS unit_cost,
        CASE WHEN b.name IS NULL THEN 0 ELSE greatest(0, least(s.last_sold, b.last_bought)
            - greatest(s.last_sold - s.units_sold, b.last_bought - b.units_bought)) END AS units
    FROM days s LEFT JOIN days b ON b.name = s.name AND b.units_bought > 0
    WHERE s.units_sold > 0
)
SELECT name, transaction_date, units_sold, revenue,
    coalesce(sum(units * unit_cost), 0) AS cost_of_sales,
    (units_sold - sum(units))::BIGINT AS uncovered_units
FROM matched GROUP BY name, transaction_date, units_sold, revenue
"""

MOVING_AVERAGE_COST = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY transaction_date) AS step
    FROM ({_PRICED_MOVEMENTS})
), walk AS (
    SELECT DISTINCT name, 0::BIGINT AS step, NULL::DATE AS transaction_date,
        0::BIGINT AS units_on_hand, NULL::DOUBLE AS average_cost
    FROM days
    UNION ALL
    SELECT d.name, d.step, d.transaction_date,
        greatest(0, w.units_on_hand + d.units_bought - d.units_sold),
        CASE WHEN d.units_bought = 0 THEN w.average_cost ELSE
            (w.units_on_hand * coalesce(w.average_cost, 0) + d.spent::DOUBLE)
                / (w.units_on_hand + d.units_bought)
        END
    FROM walk w JOIN days d ON d.name = w.name AND d.step = w.step + 1
)
SELECT name, transaction_date, units_on_hand, average_cost,
    units_on_hand * coalesce(average_cost, 0) AS stock_value
FROM walk WHERE step > 0
"""

UNIT_PRICE_HISTORY = f"""
WITH days AS (
    SELECT name, transaction_date, unit_price
    FROM ({_UNIT_PRICES}) WHERE category = 'SELL' AND transaction_date IS NOT NULL
    GROUP BY name, transaction_date, unit_price
    QUALIFY row_number()
        OVER (PARTITION BY name, transaction_date ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY transaction_date)
        - row_number() OVER (PARTITION BY name, unit_price ORDER BY transaction_date) AS run
    FROM days
)
SELECT name, min(transaction_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from) AS valid_until,
    unit_price, count(*) AS selling_days
FROM runs GROUP BY name, unit_price, run
"""

UNIT_PRICE_OUTLIERS = f"""
SELECT id, name, category, transaction_date, unit_price,
    quantile_disc(unit_price, 0.5) OVER (PARTITION BY name, category) AS median_price
FROM ({_UNIT_PRICES})
QUALIFY unit_price > median_price::DECIMAL(30, 2) * 10
    OR unit_price::DECIMAL(30, 2) * 10 < median_price
"""
