"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, place + unnest(range(20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line) AS serial,
        list_distinct(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS tokens
    FROM (
        SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1)::INT - 1 AS line
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), tokens AS (
    SELECT serial, len(tokens) AS size, unnest(tokens) AS token FROM lines
), matched AS (
    SELECT own.serial FROM tokens AS own JOIN tokens AS other USING (token)
    WHERE other.serial < own.serial AND 5 * own.size >= 4 * other.size
        AND 5 * other.size >= 4 * own.size
    GROUP BY own.serial, other.serial, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), judged AS (
    SELECT doc_id, line, text, serial IN (FROM matched) AS removed FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed,
    coalesce(list(line ORDER BY line) FILTER (removed), []) AS removed_lines,
    sha256(coalesce(string_agg(judged.text, chr(10) ORDER BY line) FILTER (NOT removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item, size,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item, place + unnest(range(size)) AS place
    FROM runs JOIN windows ON ahead[1] = run[1] AND ahead[:size] = run
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
