"""DuckDB reference queries for :mod:`halfstar.plans.evaluation`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    UNREGULARIZED_MODEL_CTE,
    SPLIT_CTE,
    fit,
    rmse,
    tuned_penalties_cte,
    warm_predictions_subquery,
    with_effects,
)

_BASELINE_ERRORS = f"""
SELECT 1 AS step, 'Mean' AS method, {rmse("mu")} AS rmse, count(*) AS n_scored FROM scored
UNION ALL SELECT 2, 'Movie Effect', {rmse("mu + b_i")}, count(*) FROM scored
UNION ALL SELECT 3, 'Movie and User Effects', {rmse()}, count(*) FROM scored"""

BASELINE_LEADERBOARD = f"""
WITH {DEV_CTE}, {SPLIT_CTE}, {fit("model", "train", "SELECT 0, 0")}, scored AS {warm_predictions_subquery("model", "test")}
{_BASELINE_ERRORS}
UNION ALL SELECT 0, 'Objective', 0.8649, NULL
"""

LINEAR_HOLDOUT_ERRORS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {UNREGULARIZED_MODEL_CTE}, {tuned_penalties_cte("dev", "holdout")},
scored AS {warm_predictions_subquery("model", "holdout")}
SELECT step, method, li AS item_penalty, lu AS user_penalty, rmse,
    (SELECT count(*) FROM holdout) - n_scored AS n_cold
FROM (
    ({_BASELINE_ERRORS})
    UNION ALL BY NAME
    SELECT 4 AS step, 'Movie + User Effects + Regularization' AS method, * FROM tuned
)
WHERE n_scored > 0
"""

STRICT_HOLDOUT_ERRORS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {UNREGULARIZED_MODEL_CTE}, terms AS {with_effects("holdout")},
scored AS (
    SELECT 'mean' AS model, rating, mu AS prediction FROM terms
    UNION ALL SELECT 'item', rating, mu + b_i FROM terms
    UNION ALL SELECT 'item_user', rating, mu + b_i + b_u FROM terms
)
SELECT model, count(rating) AS n, count(rating) - count(prediction) AS n_missing,
    if(n_missing = 0, {rmse()}, NULL) AS rmse, {rmse()} AS scored_rmse
FROM (VALUES ('mean'), ('item'), ('item_user')) AS models(model) LEFT JOIN scored USING (model)
GROUP BY model
"""
