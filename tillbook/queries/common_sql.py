"""DuckDB SQL fragments shared across queries."""

from tillbook.functions.numbers import MISSING_MARKERS
from tillbook.schema import TRANSACTION_COLUMNS, UPLOAD_COLUMNS

SIGNED_AMOUNT = "CASE category WHEN 'SELL' THEN amount_inc_tax WHEN 'BUY' THEN -amount_inc_tax ELSE 0 END"
MONTH = "date_trunc('month', transaction_date)::DATE"
TRANSACTION_SELECT_LIST = ", ".join(TRANSACTION_COLUMNS)
UPLOAD_SELECT_LIST = ", ".join(UPLOAD_COLUMNS)
REQUIRED_COLUMNS_LITERAL = str(list(UPLOAD_COLUMNS))

FILE_DATE = r"""try_strptime(
    regexp_extract(file_name, '^[^_]*_(\d{1,2}_\d{1,2}_\d{4})', 1), '%d_%m_%Y')::DATE"""

PARSED_DATE = r"""CASE WHEN regexp_full_match(transaction_date, '\d{4}[-_]\d{1,2}[-_]\d{1,2}')
    THEN try_cast(replace(transaction_date, '_', '-') AS DATE) END"""


def half_even_cents(value: str) -> str:
    """Build SQL that rounds a decimal half-even to cents, returning null on overflow."""
    return f"""try_cast(
        CASE WHEN abs({value}) % 0.02 = 0.005 THEN trunc({value}, 2) ELSE round({value}, 2) END
        AS DECIMAL(18, 2))"""


def _parse_number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim({column}, ' ') AS DECIMAL(38, 16)) END"""


def _is_present_sql(column: str) -> str:
    return f"trim({column}, ' ') NOT IN {MISSING_MARKERS}"


def build_validation_ctes(source: str) -> str:
    """Build the CTEs `judged` (all rows, plus a rejection `reason`) and `valid` (typed valid rows)."""
    return f"""
numbers AS (
    SELECT *, {_parse_number_sql("quantity")} AS units, {_parse_number_sql("amount_excl_tax")} AS excl,
        {_parse_number_sql("amount_inc_tax")} AS inc
    FROM {source}
), converted AS (
    SELECT * REPLACE (try_cast(trunc(units) AS BIGINT) AS units,
        {half_even_cents("excl")} AS excl, {half_even_cents("inc")} AS inc)
    FROM numbers
), judged AS (
    SELECT *, {FILE_DATE} AS file_date, CASE
        WHEN coalesce(id, '') = '' THEN 'missing_id'
        WHEN units IS NULL THEN 'bad_quantity'
        WHEN excl IS NULL AND {_is_present_sql("amount_excl_tax")} THEN 'bad_amount_excl_tax'
        WHEN inc IS NULL AND {_is_present_sql("amount_inc_tax")} THEN 'bad_amount_inc_tax'
    END AS reason
    FROM converted
), valid AS (
    SELECT upload_id, uploaded_at, file_date, id, nullif(category, '') AS category,
        nullif(description, '') AS description, units AS quantity, excl AS amount_excl_tax,
        inc AS amount_inc_tax
    FROM judged WHERE reason IS NULL
)"""


def build_parsing_ctes(source: str) -> str:
    """Build the CTEs `files` (CSV files with their `header`) and `records` (their untyped rows)."""

    def split_fields_sql(line: str) -> str:
        return f"""list_transform(
            regexp_extract_all({line} || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

    select_list = ", ".join(
        f"CASE WHEN len(fields) = 6 THEN nullif(fields[list_position(header, '{name}')], '') END"
        f" AS {name}"
        for name in UPLOAD_COLUMNS
    )
    return rf"""
texts AS (
    SELECT *, regexp_extract_all(
        regexp_replace(file_text, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM {source} WHERE ends_with(file_name, '.csv')
), files AS (
    SELECT *, {split_fields_sql("lines[1]")} AS header FROM texts
), lines AS (
    SELECT upload_id, file_name, uploaded_at, header, unnest(lines[2:]) AS line,
        unnest(range(1, len(lines))) AS row_no
    FROM files WHERE list_sort(header) = list_sort({REQUIRED_COLUMNS_LITERAL})
), records AS (
    SELECT upload_id, row_no, file_name, uploaded_at, {select_list}, len(fields) <> 6 AS malformed
    FROM (SELECT *, {split_fields_sql("line")} AS fields FROM lines)
)"""


# Reads `valid`. Drops undated rows and ids duplicated within an upload, then selects the earliest
# arrival of each id.
FIRST_ARRIVAL_CTES = """
transformed AS (
    SELECT *, description AS name, file_date AS transaction_date
    FROM valid WHERE file_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY upload_id, id) = 1
), first_arrivals AS (
    SELECT * FROM transformed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at, upload_id) = 1
)"""

# Reads `valid`. Defines `added` (the rows a load inserts) and `loaded` (the resulting table).
LOAD_CTES = f"""{FIRST_ARRIVAL_CTES}, added AS (
    SELECT * FROM first_arrivals ANTI JOIN stored_transactions USING (id)
), loaded AS (
    SELECT {TRANSACTION_SELECT_LIST} FROM stored_transactions UNION ALL SELECT {TRANSACTION_SELECT_LIST} FROM added
)"""

INGEST_CTES = f"{build_parsing_ctes('landing_files')}, {build_validation_ctes('records')}, {LOAD_CTES}"


def build_running_balances_sql(source: str) -> str:
    """Build a query for the daily and running balance of every named product in `source`."""
    return f"""
    SELECT *, CASE WHEN balance IS NOT NULL THEN
        sum(balance) OVER (PARTITION BY name ORDER BY transaction_date NULLS FIRST)
    END AS cumulated_balance
    FROM (
        SELECT name, transaction_date, sum({SIGNED_AMOUNT}) AS balance
        FROM {source} WHERE name IS NOT NULL GROUP BY ALL
    )"""
