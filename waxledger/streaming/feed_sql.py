"""DuckDB SQL equivalents of the final results of the streaming jobs in ``feed``."""

from waxledger.plans.common_sql import FEED_ITEMS, VALID_ITEMS, MERGED_FEED

STREAM_LATEST_ITEMS = f"""WITH {FEED_ITEMS}, {VALID_ITEMS}
SELECT DISTINCT ON (collection_instance_id) collection_instance_id, run_id, folder_id, release_id,
    date_added, rating, notes
FROM loaded ORDER BY run_id DESC, page DESC, pos DESC"""

STREAM_LOAD_PROGRESS = f"""WITH {FEED_ITEMS}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS items_read,
    count(reason) AS items_bad, count(DISTINCT run_id) AS run_count
FROM items GROUP BY ALL"""

STREAM_NEW_RELEASES = f"""WITH {FEED_ITEMS}, {VALID_ITEMS}
SELECT DISTINCT ON (release_id) release_id, run_id, account, fetched_at, title
FROM loaded ANTI JOIN releases USING (release_id) ORDER BY run_id, page, pos"""

STREAM_GENRE_COUNTS = f"""{MERGED_FEED}
SELECT genre_name, count(DISTINCT release_id) AS release_count,
    count(*) - count(was_stored) AS added_count
FROM merged_release_genres
LEFT JOIN (SELECT *, true AS was_stored FROM release_genres) USING (release_id, genre_name)
GROUP BY genre_name"""
