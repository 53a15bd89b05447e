"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.monitoring`."""

from halfstar.plans.common_sql import FEED_CTE

FEED_ITEM_STATS = f"""
WITH {FEED_CTE}
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
    max(rated_at) AS last_rated_at
FROM feed GROUP BY item_id
"""

WEEKLY_RATING_DISTRIBUTION = f"""
WITH {FEED_CTE}
SELECT rated_at::DATE - days::INT AS window_start, rating, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM feed, range(7) AS offsets(days)
WHERE rated_at IS NOT NULL
GROUP BY window_start, rating
"""
