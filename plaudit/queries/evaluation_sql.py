"""DuckDB SQL equivalents of the evaluation queries."""

_OUTPUTS_CTE = "outputs AS (SELECT DISTINCT * FROM model_scores)"
_VALID_SCORES_CTE = (
    "ranked AS (SELECT * FROM outputs WHERE label IN (0, 1) AND isfinite(score))"
)

CONFUSION_MATRIX = f"""
WITH {_OUTPUTS_CTE}, cells AS (
    SELECT model_name, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT model_name, split FROM outputs)
)
SELECT model_name, split, label, prediction, count(sample_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY model_name, split, label), 0) AS rate
FROM cells LEFT JOIN outputs USING (model_name, split, label, prediction)
GROUP BY model_name, split, label, prediction
"""

ROC_CURVES = f"""
WITH {_OUTPUTS_CTE}, {_VALID_SCORES_CTE}, steps AS (
    SELECT model_name, split, score, sum(1 - label) AS negatives, sum(label) AS positives
    FROM ranked GROUP BY model_name, split, score
), points AS (
    SELECT model_name, split, score AS threshold,
           sum(negatives) OVER falling / nullif(sum(negatives) OVER curve, 0) AS fpr,
           sum(positives) OVER falling / nullif(sum(positives) OVER curve, 0) AS tpr
    FROM steps
    WINDOW curve AS (PARTITION BY model_name, split), falling AS (PARTITION BY model_name, split ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead([negatives, positives]) OVER falling IS DISTINCT FROM [negatives, positives]
), origins AS (
    SELECT model_name, split, NULL, max(fpr) * 0, max(tpr) * 0 FROM points GROUP BY model_name, split
)
SELECT model_name, split,
       row_number() OVER (PARTITION BY model_name, split ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, fpr, tpr
FROM (SELECT * FROM points UNION ALL SELECT * FROM origins)
"""

# Compute the AUC with the rank-sum (Mann-Whitney U) formula; tied scores get their average rank.
_AUCS_CTE = """
aucs AS (
    SELECT model_name, split, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           sum(label * mean_rank) - n_positive * (n_positive + 1) / 2 AS wins,
           nullif(n_positive * n_negative, 0) AS n_pairs
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name, split ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_name, split, score) - 1) / 2 AS mean_rank
        FROM ranked)
    GROUP BY model_name, split
)"""

ROC_AUCS = f"""
WITH {_OUTPUTS_CTE}, {_VALID_SCORES_CTE}, {_AUCS_CTE}
SELECT model_name, split, n_positive, n_negative, wins / n_pairs AS auc,
       round_even(100 * wins / n_pairs, 0) / 100 AS auc_rounded
FROM aucs
"""

LEADERBOARD = f"""
WITH {_OUTPUTS_CTE}, {_VALID_SCORES_CTE}, {_AUCS_CTE}, tested AS (
    SELECT model_name, count(is_right) AS n_test, avg(is_right::INT) AS test_accuracy
    FROM (
        SELECT model_name,
               CASE WHEN split = 'test' AND label IN (0, 1) AND prediction IN (0, 1) THEN label = prediction END
                   AS is_right
        FROM outputs)
    GROUP BY model_name
), measured AS (
    SELECT model_name, max(wins / n_pairs) FILTER (split = 'train') AS train_auc,
           max(wins / n_pairs) FILTER (split = 'test') AS test_auc
    FROM aucs GROUP BY model_name
)
SELECT model_name, train_auc, test_auc, n_test, test_accuracy,
       row_number() OVER (ORDER BY round(test_auc, 9) DESC NULLS LAST, model_name)::INT AS place
FROM tested LEFT JOIN measured USING (model_name)
"""
