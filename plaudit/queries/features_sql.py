"""DuckDB reference SQL for the feature extraction queries."""

from plaudit.queries.corpus_sql import TRAINING_ROWS

TERM_COUNTS_CTE = r"""
term_counts AS (
    SELECT review_id, term, count(*) AS n
    FROM (
        SELECT review_id, unnest(regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}')) AS term
        FROM prepared_reviews)
    GROUP BY review_id, term
)"""

# The following CTEs are computed per ``fit``; each fit has its own training rows in ``fitted``.
SINGLE_FIT_CTE = (
    f"fitted AS (SELECT 0 AS fit, review_id, sentiment FROM ({TRAINING_ROWS}))"
)

TFIDF_CTES = f"""{TERM_COUNTS_CTE}, vocabulary AS (
    SELECT fit, term, count(*) AS doc_freq, ln((1 + any_value(n_docs)) / (1 + doc_freq)) + 1 AS idf
    FROM (SELECT *, count(*) OVER (PARTITION BY fit) AS n_docs FROM fitted) JOIN term_counts USING (review_id)
    GROUP BY fit, term
), weights AS (
    SELECT fit, review_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY fit, review_id)) AS weight
    FROM term_counts JOIN vocabulary USING (term)
)"""

WHITESPACE_TOKENS = r"""
SELECT review_id, regexp_replace(kept, '[ \t-\r]', '|', 'g') AS tokens,
       (CASE WHEN kept = '' AND review <> '' THEN 0 ELSE len(regexp_extract_all(kept, '[ \t-\r]')) + 1 END)::INT
           AS n_tokens
FROM (SELECT *, regexp_replace(lower(coalesce(review, '')), '[ \t-\r]+$', '') AS kept FROM prepared_reviews)
"""

VOCABULARY = f"""
WITH {SINGLE_FIT_CTE}, {TFIDF_CTES}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, doc_freq, idf FROM vocabulary
"""

TFIDF_WEIGHTS = (
    f"WITH {SINGLE_FIT_CTE}, {TFIDF_CTES} SELECT review_id, term, weight FROM weights"
)
