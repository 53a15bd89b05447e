"""DuckDB reference queries for :mod:`halfstar.plans.tuning`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    GRID_CTE,
    HOLDOUT_CTE,
    SPLIT_CTE,
    errors,
    tuned_penalties_cte,
)

ITEM_PENALTY_CURVE = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {GRID_CTE}, {errors("sweep", "dev", "holdout", "SELECT penalty, 0 FROM grid")}
SELECT penalty, rmse, coalesce(n_scored, 0) AS n_scored FROM grid LEFT JOIN sweep ON penalty = li
"""

USER_PENALTY_CURVE = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {GRID_CTE}, {errors("sweep", "dev", "holdout", "SELECT 4.5, penalty FROM grid")}
SELECT penalty, rmse, coalesce(n_scored, 0) AS n_scored FROM grid LEFT JOIN sweep ON penalty = lu
"""

PENALTY_PAIR_ERRORS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {GRID_CTE},
{errors("pairs", "dev", "holdout", "SELECT a.penalty, b.penalty FROM grid AS a, grid AS b")}
SELECT li AS item_penalty, lu AS user_penalty, rmse,
    row_number() OVER (ORDER BY round(rmse, 9), li, lu) = 1 AS is_best
FROM pairs
"""

CROSS_VALIDATED_ERRORS = f"""
WITH {DEV_CTE}, {GRID_CTE},
folded AS (SELECT *, ('0x' || left(md5('1:' || rating_id), 8))::BIGINT % 5 AS own FROM dev),
train AS (
    SELECT fold, user_id, item_id, rating, avg(rating) OVER (PARTITION BY fold) AS mu
    FROM folded JOIN range(5) AS folds(fold) ON fold <> own
),
items AS (
    SELECT fold, penalty, item_id, max(mu) AS fold_mu,
        sum(rating - mu) / (count(*) + penalty) AS b_i
    FROM train, grid GROUP BY fold, penalty, item_id
),
users AS (
    SELECT fold, penalty, user_id, sum(rating - mu - b_i) / (count(*) + penalty) AS b_u
    FROM train JOIN items USING (fold, item_id) GROUP BY fold, penalty, user_id
),
per_fold AS (
    SELECT fold, penalty, sqrt(avg(pow(rating - fold_mu - b_i - b_u, 2))) AS rmse, count(*) AS n
    FROM (SELECT own AS fold, user_id, item_id, rating FROM folded)
    JOIN items USING (fold, item_id) JOIN users USING (fold, penalty, user_id)
    GROUP BY fold, penalty
)
SELECT penalty, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse,
    coalesce(sum(n), 0)::BIGINT AS n_scored
FROM grid LEFT JOIN per_fold USING (penalty) GROUP BY penalty
"""

TUNED_PENALTIES = f"""
WITH {DEV_CTE}, {SPLIT_CTE}, {tuned_penalties_cte("train", "test")}
SELECT li AS item_penalty, lu AS user_penalty, rmse, n_scored FROM tuned
"""

INNER_TUNED_ERRORS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {SPLIT_CTE}, {tuned_penalties_cte("train", "test")},
{errors("refit", "dev", "holdout", "SELECT li, lu FROM tuned")}
SELECT li AS item_penalty, lu AS user_penalty, tuned.rmse AS test_rmse,
    refit.rmse AS holdout_rmse, coalesce(refit.n_scored, 0) AS n_scored
FROM tuned LEFT JOIN refit USING (li, lu)
"""
