"""DuckDB SQL equivalent of the final result of the streaming job in ``tables``."""

from waxledger.plans.common_sql import VALID_ITEMS, MERGED_ROWS, PAGE_ITEMS

STREAM_REFRESH = f"""WITH {PAGE_ITEMS}, {VALID_ITEMS}, {MERGED_ROWS}
SELECT collection_instance_id, folder_id, i.release_id, date_added, rating, title, year,
    (SELECT count(*) FROM merged_release_artists c
     WHERE c.release_id = i.release_id) AS credit_count,
    (SELECT count(DISTINCT genre_name) FROM merged_release_genres g
     WHERE g.release_id = i.release_id) AS genre_count,
    (SELECT count(DISTINCT style_name) FROM merged_release_styles s
     WHERE s.release_id = i.release_id) AS style_count
FROM merged_collection_items i LEFT JOIN merged_releases r ON r.release_id = i.release_id"""
