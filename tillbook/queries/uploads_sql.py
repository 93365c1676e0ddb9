"""The results of `tillbook.queries.uploads`, stated in DuckDB SQL."""

from tillbook.queries.common_sql import (
    FILE_DATE,
    LOAD_CTES,
    UPLOAD_SELECT_LIST,
    build_validation_ctes,
)

_VALIDATION_CTES = build_validation_ctes("upload_rows")

CLEAN_TYPED_ROWS = f"""
WITH {_VALIDATION_CTES}
SELECT upload_id, row_no, id, nullif(category, '') AS category,
    nullif(description, '') AS description, units AS quantity, excl AS amount_excl_tax,
    inc AS amount_inc_tax
FROM judged WHERE reason IS NULL
"""

QUARANTINE_REJECTED_ROWS = f"""
WITH {_VALIDATION_CTES}
SELECT upload_id, row_no, file_name, {UPLOAD_SELECT_LIST}, reason FROM judged WHERE reason IS NOT NULL
"""

REJECTION_REPORT = f"""
WITH {_VALIDATION_CTES}
SELECT upload_id, count(*) AS rows_read, count(reason) AS rows_rejected,
    coalesce(list(id ORDER BY row_no) FILTER (reason IS NOT NULL AND id <> ''), []) AS bad_ids
FROM judged GROUP BY upload_id HAVING count(reason) > 0
"""

DROP_REPEATED_IDS = f"""
WITH {_VALIDATION_CTES}
SELECT upload_id, {UPLOAD_SELECT_LIST} FROM valid QUALIFY count(*) OVER (PARTITION BY upload_id, id) = 1
"""

WRITE_ONCE_DAILY_SNAPSHOT = f"""
WITH {_VALIDATION_CTES}, owners AS (
    SELECT file_date, first(upload_id ORDER BY uploaded_at, upload_id) AS upload_id
    FROM judged GROUP BY file_date
)
SELECT file_date AS snapshot_date, upload_id, {UPLOAD_SELECT_LIST}
FROM valid JOIN owners USING (file_date, upload_id)
"""

UPLOAD_LOAD_AUDIT = f"""
WITH {_VALIDATION_CTES}, {LOAD_CTES}, fates AS (
    SELECT j.upload_id, CASE
        WHEN j.file_date IS NULL THEN 'undated'
        WHEN j.reason IS NOT NULL THEN 'invalid'
        WHEN t.id IS NULL THEN 'repeated'
        WHEN j.id IN (SELECT id FROM stored_transactions) THEN 'stored'
        WHEN a.id IS NULL THEN 'earlier'
        ELSE 'loaded'
    END AS fate
    FROM judged j
    LEFT JOIN transformed t ON t.upload_id = j.upload_id AND t.id = j.id
    LEFT JOIN added a ON a.upload_id = j.upload_id AND a.id = j.id
)
SELECT upload_id, count(*) AS rows_read,
    count(*) FILTER (fate = 'undated') AS rows_undated,
    count(*) FILTER (fate = 'invalid') AS rows_invalid,
    count(*) FILTER (fate = 'repeated') AS rows_repeated,
    count(*) FILTER (fate = 'stored') AS rows_already_stored,
    count(*) FILTER (fate = 'earlier') AS rows_sent_earlier,
    count(*) FILTER (fate = 'loaded') AS rows_loaded
FROM fates GROUP BY upload_id
"""

LATE_UPLOAD_REPORT = f"""
SELECT *, sum(row_count) OVER (PARTITION BY file_date ORDER BY delay_days)
    / sum(row_count) OVER (PARTITION BY file_date) AS arrived_share
FROM (
    SELECT file_date, (uploaded_at::DATE - file_date)::INT AS delay_days,
        count(DISTINCT upload_id) AS upload_count, count(*) AS row_count
    FROM (SELECT *, {FILE_DATE} AS file_date FROM upload_rows)
    WHERE file_date IS NOT NULL GROUP BY ALL
)
"""

OVERLAPPING_UPLOAD_GROUPS = """
WITH RECURSIVE stars AS (
    SELECT DISTINCT upload_id AS one, min(upload_id) OVER (PARTITION BY id) AS other
    FROM upload_rows WHERE id <> ''
), links AS MATERIALIZED (
    SELECT one, other FROM stars UNION SELECT other, one FROM stars
), reach AS (
    SELECT upload_id, upload_id AS reached FROM upload_rows
    UNION
    SELECT upload_id, other FROM reach JOIN links ON reached = one
)
SELECT upload_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY upload_id
"""
