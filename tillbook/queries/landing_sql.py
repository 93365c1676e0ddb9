"""The results of `tillbook.queries.landing`, stated in DuckDB SQL."""

from tillbook.queries.common_sql import (
    FILE_DATE,
    REQUIRED_COLUMNS_LITERAL,
    UPLOAD_SELECT_LIST,
    build_parsing_ctes,
    build_validation_ctes,
)

LANDING_MANIFEST = f"""
WITH {build_parsing_ctes("landing_files")}
SELECT upload_id, folder, file_name, {FILE_DATE} AS file_date, strlen(file_text) AS size_bytes,
    greatest(len(lines) - 1, 0) AS record_count,
    count(*) OVER (PARTITION BY folder) = 1 AS alone_in_folder
FROM files
"""

READ_LANDING_CSV = f"""
WITH {build_parsing_ctes("landing_files")}
SELECT upload_id, {UPLOAD_SELECT_LIST}, malformed FROM records
"""

CHECK_UPLOAD_COLUMNS = f"""
WITH {build_parsing_ctes("landing_files")}, compared AS (
    SELECT upload_id, header,
        list_filter({REQUIRED_COLUMNS_LITERAL}, lambda c: NOT list_contains(coalesce(header, []), c))
            AS missing_columns,
        list_filter(coalesce(header, []),
            lambda c, i: NOT list_contains({REQUIRED_COLUMNS_LITERAL}, c) OR list_position(header, c) < i)
            AS extra_columns
    FROM files
)
SELECT upload_id,
    CASE
        WHEN header IS NULL THEN 'empty_file'
        WHEN len(missing_columns) + len(extra_columns) = 0 THEN 'ok'
        ELSE 'wrong_columns'
    END AS status,
    missing_columns, extra_columns
FROM compared
"""

REJECTION_REASONS = f"""
WITH {build_parsing_ctes("landing_files")}, {build_validation_ctes("records")}, rejections AS (
    SELECT upload_id, file_name, row_no, if(malformed, 'malformed_record', reason) AS reason
    FROM judged WHERE file_date IS NOT NULL
    UNION ALL
    SELECT upload_id, file_name, 0, CASE
        WHEN {FILE_DATE} IS NULL THEN 'no_date'
        WHEN header IS NULL THEN 'empty_file'
        WHEN list_sort(header) <> list_sort({REQUIRED_COLUMNS_LITERAL}) THEN 'wrong_columns'
    END
    FROM files
)
SELECT upload_id, file_name, reason, count(*) AS rejections, min(row_no) AS first_record
FROM rejections WHERE reason IS NOT NULL GROUP BY ALL
"""

RESENT_FILES = f"""
SELECT upload_id, first(upload_id) OVER copies AS original_upload_id,
    file_name = first(file_name) OVER copies AS same_name,
    file_date IS NOT DISTINCT FROM first(file_date) OVER copies AS same_file_date
FROM (SELECT *, {FILE_DATE} AS file_date FROM landing_files)
WHERE ends_with(file_name, '.csv') AND file_text <> ''
WINDOW copies AS (PARTITION BY file_text ORDER BY uploaded_at, upload_id)
QUALIFY upload_id <> original_upload_id
"""

MISSING_UPLOAD_DAYS = f"""
WITH covered AS (
    SELECT split_part(file_name, '_', 1) AS sender, {FILE_DATE} AS day
    FROM landing_files WHERE ends_with(file_name, '.csv') AND day IS NOT NULL
), expected AS (
    SELECT sender,
        unnest(generate_series(min(day), (SELECT max(day) FROM covered), INTERVAL 1 DAY))::DATE
        AS day
    FROM covered GROUP BY sender
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY sender ORDER BY day)::INT AS gap
    FROM expected ANTI JOIN covered USING (sender, day)
)
SELECT sender, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY sender, gap
"""
