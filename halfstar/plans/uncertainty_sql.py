"""DuckDB reference queries for the exact results of :mod:`halfstar.plans.uncertainty`."""

from halfstar.plans.common_sql import DEV_CTE, HOLDOUT_CTE, fit


def _support_bucket(count_col: str) -> str:
    return f"CASE WHEN {count_col} >= 64 THEN 64 WHEN {count_col} >= 8 THEN 8 WHEN {count_col} >= 1 THEN 1 ELSE 0 END"


def _scored_subquery(table_name: str) -> str:
    return f"""(
    SELECT rating_id, rating, {_support_bucket("n_user")} AS user_support,
        {_support_bucket("n_item")} AS item_support,
        (SELECT avg(rating) FROM seen) + coalesce(b_i, 0) + coalesce(b_u, 0) AS prediction
    FROM {table_name} LEFT JOIN model_items USING (item_id) LEFT JOIN model_users USING (user_id)
)"""


PREDICTION_INTERVALS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE},
folded AS (
    SELECT *, ('0x' || md5('1:' || user_id || ':' || item_id)[:8])::BIGINT % 5 AS fold FROM dev
),
seen AS (SELECT * FROM folded WHERE fold > 0),
unseen AS (SELECT * FROM folded WHERE fold = 0),
{fit("model", "seen", "SELECT 4.5, 5")},
margins AS (
    SELECT user_support, item_support,
        list_sort(list(round(abs(rating - prediction), 9)))[(9 * count(*) + 18) // 10] AS margin
    FROM {_scored_subquery("unseen")} GROUP BY user_support, item_support
)
SELECT * EXCLUDE (margin),
    least(greatest(coalesce(prediction - margin, 0.5), 0.5), 5) AS lo,
    least(greatest(coalesce(prediction + margin, 5), 0.5), 5) AS hi,
    rating BETWEEN lo - 1e-9 AND hi + 1e-9 AS is_covered
FROM {_scored_subquery("holdout")} LEFT JOIN margins USING (user_support, item_support)
"""
