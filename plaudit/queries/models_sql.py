"""DuckDB reference SQL for the naive Bayes queries."""

from plaudit.queries.features_sql import SINGLE_FIT_CTE, TFIDF_CTES

# These CTEs depend on ``fitted`` (training rows), ``alphas`` (smoothing values) and ``scored`` (rows to score).
NAIVE_BAYES_CTES = f"""{TFIDF_CTES}, classes AS (
    SELECT fit, sentiment, ln(count(*) / sum(count(*)) OVER (PARTITION BY fit)) AS log_prior
    FROM fitted GROUP BY fit, sentiment
    QUALIFY count(*) OVER (PARTITION BY fit) = 2
), masses AS (
    SELECT fit, sentiment, term, sum(weight) AS mass
    FROM fitted JOIN weights USING (fit, review_id) GROUP BY fit, sentiment, term
), smoothed_classes AS (
    SELECT *, unnest((SELECT list(alpha) FROM alphas)) AS alpha FROM classes
), parameters AS (
    SELECT fit, alpha, sentiment, term, log_prior,
           ln(smoothed / sum(smoothed) OVER (PARTITION BY fit, alpha, sentiment)) AS log_prob
    FROM (
        SELECT *, coalesce(mass, 0) + greatest(alpha, 1e-10) AS smoothed
        FROM smoothed_classes JOIN vocabulary USING (fit) LEFT JOIN masses USING (fit, sentiment, term))
), evidence AS (
    SELECT fit, alpha, review_id, sentiment, sum(weight * log_prob) AS of_terms
    FROM scored JOIN weights USING (fit, review_id) JOIN parameters USING (fit, term)
    GROUP BY fit, alpha, review_id, sentiment
), margins AS (
    SELECT fit, alpha, review_id, sum((2 * sentiment - 1) * (log_prior + coalesce(of_terms, 0))) AS margin
    FROM scored JOIN smoothed_classes USING (fit) LEFT JOIN evidence USING (fit, alpha, review_id, sentiment)
    GROUP BY fit, alpha, review_id
)"""

_TRAINING_SET_CTES = f"""
WITH {SINGLE_FIT_CTE},
alphas AS (SELECT 1.0::DOUBLE AS alpha),
scored AS (SELECT 0 AS fit, review_id FROM prepared_reviews WHERE split = 'test'),
{NAIVE_BAYES_CTES}"""

NAIVE_BAYES_PARAMETERS = (
    f"{_TRAINING_SET_CTES} SELECT sentiment, term, log_prob, log_prior FROM parameters"
)

NAIVE_BAYES_PREDICTIONS = f"""{_TRAINING_SET_CTES}
SELECT review_id, 1 / (1 + exp(-margin)) AS score, (round(score, 9) > 0.5)::INT AS prediction FROM margins
"""
