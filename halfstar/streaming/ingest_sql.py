"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.ingest`."""

from halfstar.plans.common_sql import FEED_CTE

INGESTED_RATINGS = f"""
WITH {FEED_CTE}
SELECT rating_id, user_id, item_id, rating, rated_at, title, genres, received_at
FROM feed LEFT JOIN movies USING (item_id)
"""
