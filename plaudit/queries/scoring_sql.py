"""DuckDB reference SQL for the queries on stored models."""

from plaudit.queries.features_sql import TERM_COUNTS_CTE

_TERM_POLARITY_SUBQUERY = """(
    SELECT model_id, feature, weight, abs(weight) AS abs_weight,
           CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS polarity
    FROM model_terms WHERE feature <> '(intercept)'
)"""

RANKED_COEFFICIENTS = f"""
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY abs_weight DESC, polarity, feature) AS term_rank
FROM {_TERM_POLARITY_SUBQUERY}
"""

TOP_FEATURES = f"""
SELECT model_id, polarity,
       row_number() OVER (PARTITION BY model_id, polarity ORDER BY abs_weight DESC, feature)::INT AS term_rank,
       feature, weight
FROM {_TERM_POLARITY_SUBQUERY}
QUALIFY term_rank <= 20
"""

ALL_MODEL_SCORES = f"""
WITH {TERM_COUNTS_CTE}, intercepts AS (
    SELECT model_id, coalesce(max(weight) FILTER (feature = '(intercept)'), 0) AS intercept
    FROM model_terms GROUP BY model_id
), evidence AS (
    SELECT model_id, review_id, sum(n * idf * weight) / nullif(sqrt(sum((n * idf) ** 2)), 0) AS of_terms
    FROM term_counts JOIN model_terms ON feature = term GROUP BY model_id, review_id
), wanted AS (
    SELECT review_id, unnest((SELECT list(model_id) FROM intercepts)) AS model_id FROM prepared_reviews
)
SELECT model_id, review_id, intercept + coalesce(of_terms, 0) AS margin, 1 / (1 + exp(-margin)) AS score,
       (round(margin, 9) > 0)::INT AS prediction
FROM wanted JOIN intercepts USING (model_id) LEFT JOIN evidence USING (model_id, review_id)
"""
