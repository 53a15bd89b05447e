"""DuckDB reference queries for :mod:`halfstar.plans.context`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    GENRE_LABELS,
    HOLDOUT_CTE,
    REGULARIZED_MODEL_CTE,
    rmse,
    warm_predictions_subquery,
    with_effects,
)

_RESIDUALS_CTE = f"""{DEV_CTE}, {REGULARIZED_MODEL_CTE},
residuals AS (
    SELECT *, rating - prediction AS residual, date_trunc('month', rated_at)::DATE AS month_start
    FROM {warm_predictions_subquery("model", "dev")}
),
by_genre AS (SELECT *, unnest({GENRE_LABELS}) AS genre FROM residuals)"""

GENRE_EFFECTS = f"""
WITH {_RESIDUALS_CTE}
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
    avg(residual) AS b_g
FROM by_genre GROUP BY genre
"""

MONTHLY_EFFECTS = f"""
WITH {_RESIDUALS_CTE}
SELECT month_start, count(*) AS n, avg(rating) AS mean_rating, avg(residual) AS b_t
FROM residuals WHERE rated_at IS NOT NULL GROUP BY month_start
"""

GENRE_AFFINITIES = f"""
WITH {_RESIDUALS_CTE}
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 5) AS affinity
FROM by_genre GROUP BY user_id, genre
"""

CONTEXT_LEADERBOARD = f"""
WITH {_RESIDUALS_CTE}, {HOLDOUT_CTE},
months AS (SELECT month_start, sum(residual) / (count(*) + 5) AS b_t FROM residuals GROUP BY ALL),
affinities AS (
    SELECT user_id, genre, sum(residual - coalesce(b_t, 0)) / (count(*) + 5) AS affinity
    FROM by_genre LEFT JOIN months USING (month_start) GROUP BY ALL
),
asked AS (
    SELECT *, date_trunc('month', rated_at)::DATE AS month_start, unnest({GENRE_LABELS}) AS genre
    FROM {warm_predictions_subquery("model", "holdout")}
),
scored AS (
    SELECT rating_id, rating, prediction, coalesce(b_t, 0) AS b_t, avg(coalesce(affinity, 0)) AS a
    FROM asked LEFT JOIN months USING (month_start) LEFT JOIN affinities USING (user_id, genre)
    GROUP BY ALL
)
SELECT 1 AS step, 'effects' AS method, {rmse()} AS rmse, count(*) AS n_scored FROM scored
UNION ALL SELECT 2, 'time', {rmse("prediction + b_t")}, count(*) FROM scored
UNION ALL SELECT 3, 'time_genre', {rmse("prediction + b_t + a")}, count(*) FROM scored
"""


def _eras_cte(prefix: str, key: str, source: str) -> str:
    """Build CTEs ending in ``<prefix>_rows``: ``source`` with era effects added to ``prediction``.

    Each row of the recursive CTE is a time series segment; the leaf segments are the eras.
    """
    return f"""
{prefix}_days AS (
    SELECT {key} AS id, day, count(*) AS n, sum(rating - prediction) AS total
    FROM {source} WHERE is_dev AND day IS NOT NULL GROUP BY id, day
),
{prefix}_parts AS (
    SELECT DISTINCT id, '-infinity'::DATE AS first_day, 'infinity'::DATE AS last_day
    FROM {prefix}_days
    UNION ALL
    SELECT id, if(is_later, day, first_day), if(is_later, last_day, day - 1)
    FROM (
        SELECT * FROM (
            SELECT id, first_day, last_day, day,
                sum(n) OVER so_far - n AS n_early, sum(total) OVER so_far - total AS early,
                sum(n) OVER part - n_early AS n_late, sum(total) OVER part - early AS late,
                abs(late / n_late - early / n_early) * sqrt(n_early * n_late / (n_early + n_late))
                    AS score
            FROM {prefix}_parts JOIN {prefix}_days USING (id)
            WHERE day BETWEEN first_day AND last_day
            WINDOW part AS (PARTITION BY id, first_day),
                so_far AS (PARTITION BY id, first_day ORDER BY day)
        )
        WHERE n_early > 0 AND round(score, 9) >= 3
        QUALIFY row_number() OVER (PARTITION BY id, first_day ORDER BY -round(score, 9), day) = 1
    ), (VALUES (false), (true)) AS sides(is_later)
),
{prefix}_eras AS (
    SELECT id, first_day, last_day, sum(total) / (sum(n) + 5) AS effect
    FROM (SELECT id, first_day, min(last_day) AS last_day FROM {prefix}_parts GROUP BY ALL)
    JOIN {prefix}_days USING (id)
    WHERE day BETWEEN first_day AND last_day AND (isfinite(first_day) OR isfinite(last_day))
    GROUP BY ALL
),
{prefix}_rows AS (
    SELECT {source}.* REPLACE (prediction + coalesce(effect, 0) AS prediction)
    FROM {source} LEFT JOIN {prefix}_eras ON id = {key} AND day BETWEEN first_day AND last_day
)"""


ERA_PREDICTIONS = f"""
WITH RECURSIVE {DEV_CTE}, {HOLDOUT_CTE}, {REGULARIZED_MODEL_CTE},
together AS (SELECT *, true AS is_dev FROM dev UNION ALL SELECT *, false FROM holdout),
static_rows AS (
    SELECT *, rated_at::DATE AS day, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS static_prediction,
        static_prediction AS prediction
    FROM {with_effects("together")}
),
{_eras_cte("overall", "0", "static_rows")},
{_eras_cte("item", "item_id", "overall_rows")},
{_eras_cte("user", "user_id", "item_rows")}
SELECT rating_id, rating, static_prediction, prediction FROM user_rows WHERE NOT is_dev
"""
