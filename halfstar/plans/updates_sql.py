"""DuckDB reference queries for :mod:`halfstar.plans.updates`."""

from halfstar.plans.common_sql import DEV_CTE, FEED_CTE, SELECT_MODEL_EFFECTS, fit

_ALL_RATINGS_CTE = f"""{DEV_CTE}, {FEED_CTE},
all_ratings AS (
    SELECT user_id, item_id, rating_id, rating, rated_at, 'dev' AS origin FROM dev
    UNION ALL SELECT user_id, item_id, rating_id, rating, rated_at, 'feed' FROM feed
)"""

CURRENT_RATINGS = f"""
WITH {_ALL_RATINGS_CTE}
SELECT * FROM all_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY rated_at DESC NULLS LAST, origin = 'feed' DESC, rating_id DESC
) = 1
"""

REFITTED_EFFECTS = f"""
WITH {_ALL_RATINGS_CTE}, {fit("model", "all_ratings", "SELECT 4.5, 5")}
{SELECT_MODEL_EFFECTS}
"""
