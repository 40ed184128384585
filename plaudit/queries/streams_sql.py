"""DuckDB reference SQL for each streaming job's output after it has processed all available input."""

from plaudit.queries.features_sql import SINGLE_FIT_CTE, TERM_COUNTS_CTE
from plaudit.queries.pages_sql import AVAILABILITY
from plaudit.queries.tuning_sql import LATEST_ENTRIES

PAGE_ALERTS = (
    f"SELECT snapshot_id, url, fetched_at FROM ({AVAILABILITY}) WHERE available"
)

PAGE_STATUS = f"""
SELECT url, snapshot_id, fetched_at, available,
       max(fetched_at) FILTER (available) OVER (PARTITION BY url) AS last_available_at
FROM ({AVAILABILITY})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) = 1
"""

NAIVE_BAYES_ON_COUNTS = f"""
WITH {SINGLE_FIT_CTE}, {TERM_COUNTS_CTE}, counts AS (
    SELECT fit, sentiment, term, sum(n)::BIGINT AS n FROM fitted JOIN term_counts USING (review_id)
    GROUP BY fit, sentiment, term
), classes AS (
    SELECT fit, sentiment, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM fitted GROUP BY fit, sentiment
)
SELECT sentiment, term, coalesce(n, 0) AS term_count,
       ln((term_count + 1) / sum(term_count + 1) OVER (PARTITION BY sentiment)) AS log_prob, log_prior
FROM classes JOIN (SELECT DISTINCT fit, term FROM counts) USING (fit) LEFT JOIN counts USING (fit, sentiment, term)
"""

CONFUSION_COUNTS = """
SELECT model_name, split,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       (tn + tp) / count(*) AS accuracy
FROM (SELECT DISTINCT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1))
GROUP BY model_name, split
"""

TRIAL_STATES = f"""
SELECT run_id, trial, entry_id, status, family, alpha, penalty, c, loss, logged_at FROM ({LATEST_ENTRIES})
"""
