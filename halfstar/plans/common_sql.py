"""Shared CTEs and subqueries for building the jobs' reference SQL.

The queries implement the definitions directly, with whole-table windows and one fit per
candidate. They validate results on small tables and share no optimizations with the jobs.
"""

IS_VALID = "user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5"

DEV_CTE = f"dev AS (SELECT * FROM dev_ratings WHERE {IS_VALID})"
HOLDOUT_CTE = f"holdout AS (SELECT * FROM holdout_ratings WHERE {IS_VALID})"
FEED_CTE = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"

GRID_CTE = "grid AS (SELECT step / 2 AS penalty FROM range(21) AS steps(step))"

GENRE_NAMES = """list_distinct(list_filter(
    list_transform(string_split(coalesce(genres, ''), '|'), lambda g: trim(g, ' ')),
    lambda g: g <> ''))"""
GENRE_LABELS = (
    f"CASE WHEN len({GENRE_NAMES}) = 0 THEN ['(none)'] ELSE {GENRE_NAMES} END"
)

SPLIT_CTE = """
breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM dev
),
stratified AS (
    SELECT *, greatest((SELECT count(*) FROM breaks WHERE edge < rating), 1)::INT AS stratum
    FROM dev
),
drawn AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || rating_id))
        <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_test
    FROM stratified
),
train AS (SELECT * FROM drawn WHERE NOT is_test),
test AS (
    SELECT * FROM drawn
    WHERE is_test
        AND user_id IN (SELECT user_id FROM train)
        AND item_id IN (SELECT item_id FROM train)
)"""

# k-core decomposition: each step drops edges with an endpoint of degree <= k, raising k if none exist.
CORES_CTE = """
shrinking AS (
    SELECT DISTINCT user_id, item_id, 0::BIGINT AS k, 1::BIGINT AS fewest FROM dev
    UNION ALL
    SELECT user_id, item_id, greatest(k, min(n_partners) OVER ()), n_partners
    FROM (
        SELECT user_id, item_id, k, least(
            count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)
        ) AS n_partners
        FROM shrinking WHERE fewest > k
    )
),
user_cores AS (
    SELECT user_id, count(*) FILTER (k = 0) AS n_partners, max(k) AS user_core
    FROM shrinking GROUP BY user_id
),
item_cores AS (
    SELECT item_id, count(*) FILTER (k = 0) AS n_partners, max(k) AS item_core
    FROM shrinking GROUP BY item_id
)"""


def rmse(prediction: str = "prediction") -> str:
    """Build a SQL expression for the root mean squared error of ``prediction`` against ``rating``."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def fit(name: str, ratings: str, penalties: str) -> str:
    """Build CTEs ``<name>_items`` and ``<name>_users``, fitted per ``(li, lu)`` row of ``penalties``."""
    return f"""
{name}_items AS (
    SELECT li, lu, mu, item_id, count(*) AS n_item, sum(rating - mu) / (count(*) + li) AS b_i
    FROM {ratings}, (SELECT avg(rating) AS mu FROM {ratings}), ({penalties}) AS penalties(li, lu)
    GROUP BY li, lu, mu, item_id
),
{name}_users AS (
    SELECT li, lu, user_id, count(*) AS n_user, sum(rating - mu - b_i) / (count(*) + lu) AS b_u
    FROM {ratings} JOIN {name}_items USING (item_id)
    GROUP BY li, lu, user_id
)"""


def warm_predictions_subquery(name: str, table: str) -> str:
    """Build a subquery adding model ``name``'s terms and ``prediction``, dropping cold-start rows."""
    return f"""(
    SELECT *, mu + b_i + b_u AS prediction
    FROM {table} JOIN {name}_items USING (item_id) JOIN {name}_users USING (li, lu, user_id)
)"""


def with_effects(table: str) -> str:
    """Build a subquery that left-joins ``table`` to the terms of ``model``, fitted on ``dev``."""
    return f"""(
    SELECT {table}.*, (SELECT avg(rating) FROM dev) AS mu, b_i, b_u
    FROM {table} LEFT JOIN model_items USING (item_id) LEFT JOIN model_users USING (user_id)
)"""


def errors(name: str, train: str, test: str, penalties: str) -> str:
    """Build the ``<name>`` CTE with the test RMSE of a separate fit for each pair of penalties."""
    return f"""{fit(name, train, penalties)},
{name} AS (
    SELECT li, lu, {rmse()} AS rmse, count(*) AS n_scored FROM {warm_predictions_subquery(name, test)} GROUP BY li, lu
)"""


def tuned_penalties_cte(train: str, test: str) -> str:
    """Build the ``tuned`` CTE with the sequentially tuned item and user penalties and their RMSE."""
    best_item_penalty = (
        "(SELECT li FROM item_sweep ORDER BY round(rmse, 9), li LIMIT 1)"
    )
    return f"""{GRID_CTE},
{errors("item_sweep", train, test, "SELECT penalty, 0 FROM grid")},
{errors("user_sweep", train, test, f"SELECT li, penalty FROM {best_item_penalty}, grid")},
tuned AS (SELECT * FROM user_sweep ORDER BY round(rmse, 9), lu LIMIT 1)"""


UNREGULARIZED_MODEL_CTE = fit("model", "dev", "SELECT 0, 0")
REGULARIZED_MODEL_CTE = fit("model", "dev", "SELECT 4.5, 5")

SELECT_MODEL_EFFECTS = """
SELECT 'item' AS entity, item_id AS id, n_item AS n, b_i AS effect, mu FROM model_items
UNION ALL
SELECT 'user', user_id, n_user, b_u, (SELECT max(mu) FROM model_items) FROM model_users"""
