"""DuckDB reference queries for :mod:`halfstar.plans.profiling`."""

from halfstar.plans.common_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    UNREGULARIZED_MODEL_CTE,
    SPLIT_CTE,
)

_TOTALS_CTE = """
totals AS (
    SELECT 'user' AS entity, user_id AS id, count(*) AS n, avg(rating) AS mean FROM dev GROUP BY id
    UNION ALL
    SELECT 'item', item_id, count(*), avg(rating) FROM dev GROUP BY item_id
)"""


def _summary_query(ratings_table: str) -> str:
    return f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
    max(rating) AS max_rating, min(rating) AS min_rating,
    round_even(avg(n_item), 0)::BIGINT AS ratings_per_item,
    round_even(avg(n_user), 0)::BIGINT AS ratings_per_user
FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_item,
        count(*) OVER (PARTITION BY user_id) AS n_user
    FROM {ratings_table}
)"""


def _histogram_query(value_expr: str, edge: str = "{}") -> str:
    return f"""
WITH {DEV_CTE}, {_TOTALS_CTE},
points AS (SELECT entity, {value_expr} AS x FROM totals),
widths AS (
    SELECT entity, if(max(x) - min(x) > 1e-12, (max(x) - min(x)) / 29, 0.1) AS w
    FROM points GROUP BY entity
),
binned AS (
    SELECT entity, w, ceil(x / w - 0.5 - 1e-8)::BIGINT AS k FROM points JOIN widths USING (entity)
),
bins AS (
    SELECT entity, w, min(k) AS first_k, unnest(generate_series(min(k), max(k))) AS k
    FROM binned GROUP BY entity, w
)
SELECT entity, (k - first_k)::INT AS bin,
    {edge.format("(k - 0.5) * w")} AS lo, {edge.format("(k + 0.5) * w")} AS hi,
    (SELECT count(*) FROM binned WHERE binned.entity = bins.entity AND binned.k = bins.k) AS n
FROM bins
"""


DATASET_SUMMARIES = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}
SELECT 'dev' AS dataset, * FROM ({_summary_query("dev")})
UNION ALL
SELECT 'holdout', * FROM ({_summary_query("holdout")})
"""

TRAINING_SUMMARY = f"""
WITH {DEV_CTE}, {SPLIT_CTE}
SELECT * REPLACE ((SELECT count(*) FROM dev) AS n_ratings) FROM ({_summary_query("train")})
"""

FIRST_RATINGS = f"WITH {DEV_CTE} SELECT * FROM dev ORDER BY rating_id LIMIT 6"

RATING_DISTRIBUTION = f"""
WITH {DEV_CTE}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM dev) AS share
FROM dev GROUP BY rating
"""

USER_STATS = f"""
WITH {DEV_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM dev GROUP BY user_id
"""

ITEM_STATS = f"""
WITH {DEV_CTE},
titles AS (
    SELECT item_id, title FROM dev WHERE title IS NOT NULL GROUP BY item_id, title
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, title) = 1
)
SELECT item_id, titles.title, count(*) AS n, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM dev LEFT JOIN titles USING (item_id)
GROUP BY item_id, titles.title
"""

ACTIVITY_COUNTS = f"""
WITH {DEV_CTE}
SELECT rating_id, user_id, item_id, rating,
    count(*) OVER (PARTITION BY item_id) AS n_item, count(*) OVER (PARTITION BY user_id) AS n_user
FROM dev
"""

ACTIVITY_HISTOGRAMS = _histogram_query("log10(n)", edge="pow(10, {})")
MEAN_HISTOGRAMS = _histogram_query("mean")
DEVIATION_HISTOGRAMS = _histogram_query("mean - (SELECT avg(rating) FROM dev)")

DEVIATIONS = f"""
WITH {DEV_CTE}, {_TOTALS_CTE}
SELECT entity, id, n, mean - (SELECT avg(rating) FROM dev) AS deviation FROM totals
"""

DISTRIBUTION_SHAPES = f"""
WITH {DEV_CTE}, {_TOTALS_CTE},
points AS (
    SELECT 'rating' AS measure, rating AS x FROM dev
    UNION ALL SELECT entity || '_mean', mean FROM totals
    UNION ALL SELECT entity || '_log_count', log10(n) FROM totals
),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY measure) AS d FROM points)
SELECT measure, count(*) AS n, avg(x) AS mean_value, median(x) AS median_value,
    if(avg(d * d) >= 1e-12, avg(pow(d, 3)) / pow(avg(d * d), 1.5), NULL) AS skew,
    if(avg(d * d) >= 1e-12, avg(pow(d, 4)) / pow(avg(d * d), 2) - 3, NULL) AS excess_kurtosis
FROM centred GROUP BY measure
"""

HIGHEST_ITEM_EFFECTS = f"""
WITH {DEV_CTE}, {UNREGULARIZED_MODEL_CTE}
SELECT row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id, rating, title)::INT AS place,
    item_id, title, b_i, n_item AS n, rating
FROM (SELECT DISTINCT item_id, title, rating FROM dev) JOIN model_items USING (item_id)
QUALIFY place <= 10
"""

LOWEST_USER_EFFECTS = f"""
WITH {DEV_CTE}, {UNREGULARIZED_MODEL_CTE}
SELECT row_number() OVER (ORDER BY round(b_u, 9), user_id, rating)::INT AS place,
    user_id, b_u, n_user AS n, rating
FROM (SELECT DISTINCT user_id, rating FROM dev) JOIN model_users USING (user_id)
QUALIFY place <= 10
"""

HEAVY_HITTERS = f"""
WITH {DEV_CTE}
SELECT item_id, count(*) AS n_estimate, (SELECT count(*) FROM dev) AS n_total
FROM dev GROUP BY item_id
HAVING 500 * count(*) >= (SELECT count(*) FROM dev)
"""
