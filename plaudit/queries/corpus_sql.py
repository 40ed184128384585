"""DuckDB SQL equivalents of the corpus queries."""

TRAINING_ROWS = (
    "SELECT * FROM prepared_reviews WHERE split = 'train' AND sentiment IN (0, 1)"
)

_ANY_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_VALID_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",]*)'
_DELIVERED_RECORDS_CTES = rf"""
file_lines AS (
    SELECT file_id, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM review_files
), written AS (
    SELECT file_id, regexp_full_match(line, '{_VALID_FIELD_PATTERN},{_VALID_FIELD_PATTERN}') AS sound,
           regexp_extract(line, '^{_VALID_FIELD_PATTERN},{_VALID_FIELD_PATTERN}$', ['review', 'sentiment']) AS pair
    FROM (SELECT file_id, unnest(lines[2:]) AS line FROM file_lines)
), records AS (
    SELECT file_id, sound, fields[1] AS review, fields[2] AS sentiment
    FROM (
        SELECT *, list_transform([pair.review, pair.sentiment],
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
        FROM written)
)"""

WELL_FORMED_RECORDS = f"WITH {_DELIVERED_RECORDS_CTES} SELECT file_id, review, sentiment FROM records WHERE sound"

FILE_PROFILES = f"""
WITH {_DELIVERED_RECORDS_CTES}
SELECT file_id,
       coalesce(any_value(len(regexp_extract_all(',' || lines[1], ',{_ANY_FIELD_PATTERN}'))), 0)::INT AS n_cols,
       count(*) FILTER (sound) AS n_rows,
       count(*) FILTER (NOT sound) AS n_malformed,
       count(*) FILTER (sentiment IN ('positive', '1')) AS n_positive,
       count(*) FILTER (sentiment IN ('negative', '0')) AS n_negative
FROM file_lines LEFT JOIN records USING (file_id)
GROUP BY file_id
"""

CURRENT_RECORDS = f"""
WITH {_DELIVERED_RECORDS_CTES}, current_files AS (
    SELECT file_name, file_id FROM review_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) = 1
)
SELECT file_name, file_id, review, sentiment FROM current_files JOIN records USING (file_id) WHERE sound
"""

PREPARED_SETS = """
SELECT review_id, split, review, sentiment, number_of_sentences, review_length, len(p.ne)::INT AS n_entities,
       CASE WHEN p.ne IS NOT NULL THEN coalesce(list_aggregate(p.ne, 'string_agg', '|'), '') END AS ne
FROM prepared_reviews p
WHERE split IN ('train', 'test')
"""

ENCODED_LABELS = """
SELECT review_id, review,
       CASE WHEN sentiment = 'positive' THEN 1
            WHEN sentiment = 'negative' THEN 0
            WHEN try_cast(sentiment AS INT)::VARCHAR = sentiment THEN try_cast(sentiment AS INT) END AS label
FROM reviews
"""

POSITIVE_REVIEWS = (
    "SELECT review_id, review FROM reviews WHERE sentiment IN ('positive', '1')"
)

CLASS_PROFILE = """
SELECT split, sentiment, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       count(*) FILTER (coalesce(review, '') = '') AS n_empty,
       avg(number_of_sentences) AS mean_sentences, avg(review_length) AS mean_length
FROM prepared_reviews
WHERE sentiment IN (0, 1)
GROUP BY split, sentiment
"""

FOLDS = f"""
SELECT review_id, sentiment, (ntile(5) OVER (PARTITION BY sentiment ORDER BY review_id) - 1)::INT AS fold
FROM ({TRAINING_ROWS})
"""
