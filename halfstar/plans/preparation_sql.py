"""DuckDB reference queries for :mod:`halfstar.plans.preparation`."""

from halfstar.plans.common_sql import CORES_CTE, DEV_CTE, HOLDOUT_CTE, SPLIT_CTE

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * 7) + "$"
_FIELD_EXPRESSIONS = ", ".join(
    f"regexp_extract(raw_line, '{_RECORD_PATTERN}', {k})" for k in range(1, 8)
)

ACCEPTED_EXPORT_LINES = f"""
WITH written AS (
    SELECT line_id, [{_FIELD_EXPRESSIONS}] AS fields
    FROM rating_export
    WHERE regexp_matches(raw_line, '{_RECORD_PATTERN}') AND NOT starts_with(raw_line, '"X",')
),
unquoted AS (
    SELECT line_id, list_transform(fields, lambda f: nullif(nullif(
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NA')) AS f
    FROM written
),
typed AS (
    SELECT
        line_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(f[4], '[0-9]+([.][0-9]+)?')
            THEN try_cast(f[4] AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f[5], '[0-9]{{1,10}}')
            THEN make_timestamp(try_cast(f[5] AS BIGINT) * 1000000) END AS rated_at,
        f[6] AS title,
        f[7] AS genres
    FROM unquoted
)
SELECT * FROM typed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
"""

VALIDATION_OUTCOMES = """
WITH judged AS (
    SELECT dataset, rating_id,
        CASE
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN item_id IS NULL THEN 'missing_item'
            WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
            ELSE 'valid'
        END AS outcome
    FROM (
        SELECT 'dev' AS dataset, * FROM dev_ratings
        UNION ALL
        SELECT 'holdout', * FROM holdout_ratings
    )
)
SELECT dataset, outcome, count(rating_id) AS n, min(rating_id) AS first_rating_id
FROM (VALUES ('dev'), ('holdout')) AS datasets(dataset)
CROSS JOIN (
    VALUES ('missing_user'), ('missing_item'), ('missing_rating'), ('out_of_range'), ('valid')
) AS outcomes(outcome)
LEFT JOIN judged USING (dataset, outcome)
GROUP BY dataset, outcome
"""

SPLIT_MEMBERSHIP = f"""
WITH {DEV_CTE}, {SPLIT_CTE}
SELECT rating_id, stratum,
    CASE
        WHEN NOT is_test THEN 'train'
        WHEN rating_id IN (SELECT rating_id FROM test) THEN 'test'
        ELSE 'cold'
    END AS subset
FROM drawn
"""

WARM_HOLDOUT = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}
SELECT * FROM holdout
WHERE user_id IN (SELECT user_id FROM dev) AND item_id IN (SELECT item_id FROM dev)
"""

HOLDOUT_OVERLAP = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE},
judged AS (
    SELECT user_id, item_id,
        CASE
            WHEN user_id NOT IN (SELECT user_id FROM dev)
                AND item_id NOT IN (SELECT item_id FROM dev) THEN 'unknown_both'
            WHEN user_id NOT IN (SELECT user_id FROM dev) THEN 'unknown_user'
            WHEN item_id NOT IN (SELECT item_id FROM dev) THEN 'unknown_item'
            WHEN EXISTS (
                SELECT 1 FROM dev AS d
                WHERE d.user_id = h.user_id AND d.item_id = h.item_id AND d.rating = h.rating
                    AND d.rated_at IS NOT DISTINCT FROM h.rated_at
            ) THEN 'same_rating'
            WHEN EXISTS (
                SELECT 1 FROM dev AS d WHERE d.user_id = h.user_id AND d.item_id = h.item_id
            ) THEN 'same_pair'
            ELSE 'new_pair'
        END AS status
    FROM holdout AS h
)
SELECT status, count(user_id) AS n,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM (
    VALUES ('unknown_both'), ('unknown_user'), ('unknown_item'),
        ('same_rating'), ('same_pair'), ('new_pair')
) AS statuses(status)
LEFT JOIN judged USING (status)
GROUP BY status
"""

INDEXED_TRIPLES = f"""
WITH {DEV_CTE}
SELECT rating_id, user_id, item_id,
    (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_index,
    (dense_rank() OVER (ORDER BY item_id) - 1)::INT AS item_index,
    rating
FROM dev
"""

# k-core peeling: each iteration keeps the pairs whose user and item met the minimum degree in
# the previous iteration, until all remaining pairs do.
CORE_RATINGS = f"""
WITH RECURSIVE {DEV_CTE},
peeled AS (
    SELECT DISTINCT user_id, item_id, 10::BIGINT AS n_items, 10::BIGINT AS n_users, false AS is_core
    FROM dev
    UNION ALL
    SELECT *, bool_and(least(n_items, n_users) >= 10) OVER ()
    FROM (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_items,
            count(*) OVER (PARTITION BY item_id) AS n_users
        FROM peeled WHERE NOT is_core AND least(peeled.n_items, peeled.n_users) >= 10
    )
)
SELECT rating_id, user_id, item_id, rating, n_items, n_users
FROM dev JOIN peeled USING (user_id, item_id) WHERE is_core
"""

CORE_NUMBERS = f"""
WITH RECURSIVE {DEV_CTE}, {CORES_CTE}
SELECT 'user' AS entity, user_id AS id, n_partners, user_core AS core_number FROM user_cores
UNION ALL
SELECT 'item', * FROM item_cores
"""
