"""DuckDB reference queries for :mod:`halfstar.plans.neighbours`."""

from halfstar.plans.common_sql import DEV_CTE, HOLDOUT_CTE

_PAIR_MEANS_CTE = f"{DEV_CTE}, opinions AS (SELECT user_id, item_id, avg(rating) AS v FROM dev GROUP BY ALL)"

_NEIGHBOURS_CTE = f"""{_PAIR_MEANS_CTE},
means AS (SELECT user_id, avg(v) AS m FROM opinions GROUP BY user_id),
deviations AS (
    SELECT user_id, item_id, v - m AS x, sum(pow(v - m, 2)) OVER (PARTITION BY item_id) AS s
    FROM opinions JOIN means USING (user_id)
),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
        sum(a.x * b.x) / sqrt(max(a.s) * max(b.s)) AS similarity
    FROM deviations AS a JOIN deviations AS b USING (user_id)
    WHERE a.item_id <> b.item_id AND a.s > 1e-9 AND b.s > 1e-9
    GROUP BY ALL
),
neighbours AS (
    SELECT item_id,
        row_number() OVER (
            PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id
        )::INT AS place,
        neighbour_id, n_common, similarity
    FROM pairs WHERE n_common >= 5 AND round(similarity, 9) > 0
)"""

ITEM_NEIGHBOURS = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM neighbours WHERE place <= 10"

NEIGHBOURHOOD_PREDICTIONS = f"""
WITH {_NEIGHBOURS_CTE}, {HOLDOUT_CTE},
used AS (
    SELECT rating_id, count(*) AS n_used, sum(similarity * x) / sum(similarity) AS shift
    FROM holdout JOIN neighbours USING (item_id)
    JOIN deviations ON deviations.user_id = holdout.user_id AND deviations.item_id = neighbour_id
    WHERE place <= 20 GROUP BY rating_id
)
SELECT rating_id, rating, coalesce(n_used, 0)::INT AS n_used, m + coalesce(shift, 0) AS prediction
FROM holdout LEFT JOIN means USING (user_id) LEFT JOIN used USING (rating_id)
"""

OVERLAPPING_USERS = f"""
WITH {_PAIR_MEANS_CTE},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM opinions QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
    count(*) / (max(a.size) + max(b.size) - count(*)) AS overlap, avg(abs(a.v - b.v)) AS mean_gap
FROM sized AS a JOIN sized AS b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY ALL HAVING n_common >= 10 AND overlap >= 0.5
"""
