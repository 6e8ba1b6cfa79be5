"""DuckDB reference queries for ``loading``."""

from waxledger.plans.common_sql import (
    ADDED_DATE,
    ITEMS_BEFORE_FIRST_ERROR,
    MERGED_ROWS,
    NEW_ROWS,
    PAGE_ITEMS,
)
from waxledger.schema import STORED_TABLES

_ALL_MERGED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table.name}' AS table_name, * FROM merged_{table.name}"
    for table in STORED_TABLES
)

LOAD_COLLECTION = f"""WITH {PAGE_ITEMS}, {ITEMS_BEFORE_FIRST_ERROR}, {MERGED_ROWS}
SELECT DISTINCT table_name, collection_instance_id, release_id, artist_id, role, anv, genre_name,
    style_name, folder_id, date_added, rating, notes, title, year, country, released, thumb_url,
    cover_url, resource_url, name, join_text, last_updated_utc
FROM ({_ALL_MERGED_ROWS})"""

FIRST_LOAD_OVERVIEW = f"""WITH {PAGE_ITEMS}, {ITEMS_BEFORE_FIRST_ERROR}, {NEW_ROWS}
SELECT collection_instance_id, r.release_id, title, year,
    (SELECT string_agg(name, ', ' ORDER BY name)
     FROM new_release_artists c JOIN new_artists USING (artist_id)
     WHERE c.release_id = r.release_id) AS artists,
    (SELECT string_agg(genre_name, ', ' ORDER BY genre_name)
     FROM new_release_genres g WHERE g.release_id = r.release_id) AS genres,
    {ADDED_DATE} AS date_added
FROM new_collection_items JOIN new_releases r USING (release_id)"""

_MERGE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
    (SELECT count(*) FROM new_{table.name} SEMI JOIN {table.name} USING ({", ".join(table.key)}))
        AS rows_matched,
    (SELECT count(*) FROM new_{table.name} ANTI JOIN {table.name} USING ({", ".join(table.key)}))
        AS rows_inserted,
    (SELECT count(*) FROM merged_{table.name}) AS rows_after"""
    for table in STORED_TABLES
)

LOAD_WHOLE_RUNS = f"""WITH {PAGE_ITEMS},
accepted AS (
    SELECT run_id FROM pages_read GROUP BY run_id, closing_page HAVING count(*) = closing_page
    EXCEPT SELECT run_id FROM items WHERE reason IS NOT NULL),
loaded AS (SELECT * FROM items SEMI JOIN accepted USING (run_id)),
{MERGED_ROWS} {_MERGE_COUNTS}"""
