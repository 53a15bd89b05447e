"""DuckDB reference queries for :mod:`halfstar.plans.effects`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    GENRE_NAMES,
    HOLDOUT_CTE,
    SELECT_MODEL_EFFECTS,
    UNREGULARIZED_MODEL_CTE,
    REGULARIZED_MODEL_CTE,
    fit,
    with_effects,
)

RANKED_ITEM_EFFECTS = f"""
WITH {DEV_CTE}, {UNREGULARIZED_MODEL_CTE}, {fit("shrunk", "dev", "SELECT 4.5, 5")}
SELECT item_id, n_item AS n, plain.b_i, shrunk.b_i AS shrunk_b_i,
    rank() OVER (ORDER BY round(plain.b_i, 9) DESC) AS place,
    rank() OVER (ORDER BY round(shrunk.b_i, 9) DESC) AS shrunk_place
FROM model_items AS plain JOIN shrunk_items AS shrunk USING (item_id, n_item)
"""

USER_EFFECTS = f"WITH {DEV_CTE}, {UNREGULARIZED_MODEL_CTE} SELECT user_id, n_user AS n, b_u FROM model_users"

BASELINE_PREDICTIONS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {UNREGULARIZED_MODEL_CTE}
SELECT rating_id, rating, mu AS mean_prediction, mu + b_i AS item_prediction,
    mu + b_i + b_u AS item_user_prediction
FROM {with_effects("holdout")}
"""

REGULARIZED_EFFECTS = f"WITH {DEV_CTE}, {REGULARIZED_MODEL_CTE} {SELECT_MODEL_EFFECTS}"

REGULARIZED_PREDICTIONS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {REGULARIZED_MODEL_CTE}
SELECT rating_id, user_id, item_id, rating, mu + b_i + b_u AS prediction
FROM {with_effects("holdout")}
"""

FALLBACK_SCORES = f"""
WITH {DEV_CTE}, {REGULARIZED_MODEL_CTE},
listed AS (SELECT item_id, unnest({GENRE_NAMES}) AS genre FROM movies),
levels AS (
    SELECT genre, avg(b_i) AS level FROM listed JOIN model_items USING (item_id) GROUP BY genre
),
borrowed AS (
    SELECT item_id, avg(level) AS level FROM listed JOIN levels USING (genre) GROUP BY item_id
)
SELECT request_id, mu + coalesce(b_i, level, 0) + coalesce(b_u, 0) AS prediction,
    CASE WHEN b_i IS NOT NULL THEN 'ratings' WHEN level IS NOT NULL THEN 'genres' ELSE 'none' END
        AS item_basis,
    b_u IS NOT NULL AS user_known
FROM {with_effects("score_requests")} LEFT JOIN borrowed USING (item_id)
"""

BEST_UNSEEN_ITEMS = f"""
WITH {DEV_CTE}, {REGULARIZED_MODEL_CTE}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(b_i, 9) DESC, item_id)::INT AS place,
    item_id, mu + b_i + b_u AS prediction
FROM (SELECT * FROM model_users JOIN model_items USING (li, lu))
ANTI JOIN dev USING (user_id, item_id)
QUALIFY place <= 10
"""
