"""DuckDB reference SQL for the validation and trial queries."""

from plaudit.queries.corpus_sql import FOLDS
from plaudit.queries.models_sql import NAIVE_BAYES_CTES

_FOLD_AUC_CTES = f"""
folds AS ({FOLDS}),
roles AS (SELECT *, unnest(range(5))::INT AS fit FROM folds),
fitted AS (SELECT fit, review_id, sentiment FROM roles WHERE fit <> fold),
scored AS (SELECT fit, review_id FROM roles WHERE fit = fold),
{NAIVE_BAYES_CTES}, ranks AS (
    SELECT fit, alpha, sentiment,
           rank() OVER (PARTITION BY fit, alpha ORDER BY round(margin, 9))
           + (count(*) OVER (PARTITION BY fit, alpha, round(margin, 9)) - 1) / 2 AS mean_rank
    FROM margins JOIN folds USING (review_id)
), fold_aucs AS (
    SELECT fit, alpha,
           (sum(sentiment * mean_rank) - sum(sentiment) * (sum(sentiment) + 1) / 2)
           / nullif(sum(sentiment) * sum(1 - sentiment), 0) AS auc
    FROM ranks GROUP BY fit, alpha
)"""

NAIVE_BAYES_FOLD_AUCS = f"""
WITH alphas AS (SELECT 1.0::DOUBLE AS alpha), {_FOLD_AUC_CTES}, sizes AS (
    SELECT fit, count(*) FILTER (fit <> fold) AS n_train, count(*) FILTER (fit = fold) AS n_held_out
    FROM (SELECT unnest(range(5))::INT AS fit) LEFT JOIN roles USING (fit) GROUP BY fit
)
SELECT fit AS fold, n_train, n_held_out, auc, avg(auc) OVER () AS mean_auc FROM sizes LEFT JOIN fold_aucs USING (fit)
"""

NAIVE_BAYES_GRID_TRIALS = f"""
WITH alphas AS (SELECT range::INT AS trial, range / 10 AS alpha FROM range(11)), {_FOLD_AUC_CTES}
SELECT trial, alpha, avg(auc) AS mean_auc, 1 - mean_auc AS loss,
       loss IS NOT NULL AND row_number() OVER (ORDER BY round(loss, 9) NULLS LAST, trial) = 1 AS is_best
FROM alphas LEFT JOIN fold_aucs USING (alpha)
GROUP BY trial, alpha
"""

LATEST_ENTRIES = """
SELECT *, CASE WHEN status = 'ok' AND mean_auc BETWEEN 0 AND 1 THEN 1 - mean_auc END AS loss
FROM trial_log
QUALIFY row_number() OVER (PARTITION BY run_id, trial ORDER BY logged_at DESC, entry_id DESC) = 1
"""

BEST_TRIALS = f"""
WITH states AS ({LATEST_ENTRIES}), winners AS (
    SELECT * FROM states WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mean_auc DESC, trial) = 1
)
SELECT run_id, n_trials, n_finished, trial, family, alpha, penalty, c, loss
FROM (SELECT run_id, count(*) AS n_trials, count(loss) AS n_finished FROM states GROUP BY run_id)
LEFT JOIN winners USING (run_id)
"""
