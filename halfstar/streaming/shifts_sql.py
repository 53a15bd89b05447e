"""The final result of :mod:`halfstar.streaming.shifts`, expressed in DuckDB SQL."""

from halfstar.plans.common_sql import FEED_CTE

# Each row of the recursive CTE is a time series segment, with the change point that produced it.
MEAN_SHIFTS = f"""
WITH RECURSIVE {FEED_CTE},
days AS (
    SELECT entity, if(entity = 'all', 0, item_id) AS id, rated_at::DATE AS day,
        count(*) AS n, sum(rating) AS total
    FROM feed, (VALUES ('all'), ('item')) AS entities(entity)
    WHERE rated_at IS NOT NULL
    GROUP BY ALL
),
parts AS (
    SELECT entity, id, min(day) AS first_day, max(day) AS last_day, NULL::DATE AS shifted_on,
        0::BIGINT AS n_before, 0::BIGINT AS n_after, 0::DOUBLE AS mean_before,
        0::DOUBLE AS mean_after, 0::DOUBLE AS score
    FROM days GROUP BY entity, id
    UNION ALL
    SELECT entity, id, if(is_later, day, first_day), if(is_later, last_day, day - 1), day,
        n_early, n_late, early, late, strength
    FROM (
        SELECT *, abs(late - early) * sqrt(n_early * n_late / (n_early + n_late)) AS strength
        FROM (
            SELECT entity, id, first_day, last_day, day,
                sum(n) OVER earlier AS n_early, sum(total) OVER earlier / n_early AS early,
                sum(n) OVER later AS n_late, sum(total) OVER later / n_late AS late
            FROM parts JOIN days USING (entity, id)
            WHERE day BETWEEN first_day AND last_day
            WINDOW earlier AS (
                PARTITION BY entity, id, first_day ORDER BY day
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ), later AS (
                PARTITION BY entity, id, first_day ORDER BY day
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
            )
        )
        WHERE day > first_day AND round(strength, 9) >= 3
        QUALIFY row_number() OVER (
            PARTITION BY entity, id, first_day ORDER BY round(strength, 9) DESC, day
        ) = 1
    ), (VALUES (false), (true)) AS sides(is_later)
)
SELECT entity, id, shifted_on, n_before, n_after, mean_before, mean_after, score
FROM parts WHERE shifted_on = first_day
"""
