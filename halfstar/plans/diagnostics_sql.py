"""DuckDB reference queries for :mod:`halfstar.plans.diagnostics`."""

from halfstar.plans.common_sql import (
    CORES_CTE,
    DEV_CTE,
    HOLDOUT_CTE,
    REGULARIZED_MODEL_CTE,
    fit,
    rmse,
    warm_predictions_subquery,
)

_SCORED_HOLDOUT_CTE = f"{DEV_CTE}, {HOLDOUT_CTE}, {REGULARIZED_MODEL_CTE}, scored AS {warm_predictions_subquery('model', 'holdout')}"

YEARLY_ERRORS = f"""
WITH {DEV_CTE},
dated AS (
    SELECT user_id, item_id, rating, year(rated_at)::INT AS rating_year
    FROM dev WHERE rated_at IS NOT NULL
),
history AS (
    SELECT later.rating_year, user_id, item_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) AS later
    JOIN dated ON dated.rating_year < later.rating_year
),
years AS (SELECT rating_year, count(*) AS n_history, avg(rating) AS mu FROM history GROUP BY ALL),
items AS (
    SELECT rating_year, item_id, sum(rating - mu) / (count(*) + 4.5) AS b_i
    FROM history JOIN years USING (rating_year) GROUP BY ALL
),
users AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM history JOIN years USING (rating_year) JOIN items USING (rating_year, item_id)
    GROUP BY ALL
)
SELECT rating_year, n_history, count(*) AS n, count(b_i + b_u) AS n_warm,
    {rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")} AS rmse,
    {rmse("mu + b_i + b_u")} AS warm_rmse
FROM dated JOIN years USING (rating_year)
LEFT JOIN items USING (rating_year, item_id) LEFT JOIN users USING (rating_year, user_id)
GROUP BY ALL
"""

REPLAYED_PREDICTIONS = f"""
WITH {DEV_CTE},
running AS (
    SELECT rating_id, rating,
        count(*) OVER earlier AS n_history, avg(rating) OVER earlier AS mu,
        count(*) OVER earlier_of_item AS n_item, sum(rating) OVER earlier_of_item AS item_total
    FROM dev WHERE rated_at IS NOT NULL
    WINDOW earlier AS (ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        earlier_of_item AS (
            PARTITION BY item_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        )
)
SELECT rating_id, rating, n_history, n_item,
    mu + (coalesce(item_total, 0) - n_item * mu) / (n_item + 4.5) AS prediction
FROM running
"""

ERRORS_BY_SUPPORT = f"""
WITH {_SCORED_HOLDOUT_CTE}, {fit("plain", "dev", "SELECT 0, 0")},
supports AS (
    SELECT rating_id, rating, prediction, 'item' AS entity, n_item AS n FROM scored
    UNION ALL SELECT rating_id, rating, prediction, 'user', n_user FROM scored
)
SELECT entity, pow(2, floor(log2(n)))::BIGINT AS min_support, count(*) AS n_scored,
    {rmse("plain.prediction")} AS plain_rmse, {rmse("supports.prediction")} AS regularized_rmse
FROM supports JOIN {warm_predictions_subquery("plain", "holdout")} AS plain USING (rating_id, rating)
GROUP BY ALL
"""

LARGEST_RESIDUALS = f"""
WITH {_SCORED_HOLDOUT_CTE}
SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, rating_id)::INT
        AS place,
    rating_id, user_id, item_id, title, rating, prediction, n_item, n_user
FROM scored QUALIFY place <= 100
"""

CALIBRATION_BANDS = f"""
WITH {_SCORED_HOLDOUT_CTE}
SELECT floor(2 * prediction + 0.5 + 1e-9) / 2 AS band, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {rmse()} AS rmse,
    {rmse("least(greatest(prediction, 0.5), 5)")} AS clipped_rmse
FROM scored GROUP BY band
"""

ERRORS_BY_CORE = f"""
WITH RECURSIVE {DEV_CTE}, {HOLDOUT_CTE}, {CORES_CTE}, {REGULARIZED_MODEL_CTE},
located AS (
    SELECT least(user_core, item_core) AS core, rating, prediction
    FROM (SELECT * FROM dev UNION ALL BY NAME SELECT * FROM {warm_predictions_subquery("model", "holdout")})
    JOIN user_cores USING (user_id) JOIN item_cores USING (item_id)
)
SELECT min_partners,
    (SELECT count(*) FROM user_cores WHERE user_core >= min_partners) AS n_users,
    (SELECT count(*) FROM item_cores WHERE item_core >= min_partners) AS n_items,
    count(*) - count(prediction) AS n_ratings, count(prediction) AS n_scored, {rmse()} AS rmse
FROM (SELECT DISTINCT core AS min_partners FROM located) JOIN located ON core >= min_partners
GROUP BY min_partners
"""
