"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.serving`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    FEED_CTE,
    REGULARIZED_MODEL_CTE,
    rmse,
    with_effects,
)

SCORED_REQUESTS = f"""
WITH {DEV_CTE}, {REGULARIZED_MODEL_CTE}
SELECT request_id, user_id, item_id, mu + b_i + b_u AS prediction
FROM {with_effects("score_requests")}
"""

UPDATED_USER_EFFECTS = f"""
WITH {DEV_CTE}, {FEED_CTE}, {REGULARIZED_MODEL_CTE},
all_ratings AS (
    SELECT user_id, item_id, rating, false AS is_new FROM dev
    UNION ALL SELECT user_id, item_id, rating, true FROM feed
)
SELECT user_id, count(*) FILTER (NOT is_new) AS n_dev, count(*) FILTER (is_new) AS n_feed,
    sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
FROM {with_effects("all_ratings")}
GROUP BY user_id HAVING n_feed > 0
"""

DAILY_ERRORS = f"""
WITH {DEV_CTE}, {FEED_CTE}, {REGULARIZED_MODEL_CTE}
SELECT rated_at::DATE AS rated_on, count(*) AS n, count(*) - count(b_i + b_u) AS n_cold,
    {rmse("mu + b_i + b_u")} AS rmse, rmse <= 0.8649 AS meets_target
FROM {with_effects("feed")}
WHERE rated_at IS NOT NULL GROUP BY rated_on
"""
