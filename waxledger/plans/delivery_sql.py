"""DuckDB reference queries for ``delivery``."""

from waxledger.plans.common_sql import (
    ITEMS_BEFORE_FIRST_ERROR,
    LOAD_TIME,
    MERGED_FEED,
    NEW_ROWS,
    PAGE_ITEMS,
)
from waxledger.plans.overview_sql import COLLECTION_VIEW
from waxledger.schema import STORED_TABLES, Field, Table


def _column_volume_sql(table: Table, field: Field) -> str:
    char_count_sql = (
        f"coalesce(sum(length({field.name})), 0)" if field.is_text else "NULL"
    )
    return f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({field.name} IS NULL) AS null_count, {char_count_sql}::BIGINT AS char_count
FROM {table.name}"""


def _table_growth_sql(table: Table) -> str:
    updated_count_sql = f"count(*) FILTER (last_updated_utc = {LOAD_TIME})"
    rows_stamped_sql = updated_count_sql if table.stamped else "NULL::BIGINT"
    return f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
    count(*) AS rows_after, {rows_stamped_sql} AS rows_stamped
FROM merged_{table.name}"""


PUBLISH_TABLES = " UNION ALL ".join(
    _column_volume_sql(table, field)
    for table in STORED_TABLES
    for field in table.fields
)

MERGE_INTO_DATABASE = MERGED_FEED + " UNION ALL ".join(
    map(_table_growth_sql, STORED_TABLES)
)

PUBLISH_FLAT_COLLECTION = COLLECTION_VIEW

_ORDER_BY_ARRIVAL = "ORDER BY run_id, page, pos, list_pos"

_NORMALIZED_TAGS = " ".join(
    f"""
    UNION ALL BY NAME
    SELECT '{table}' AS table_name, {key} first(tag {_ORDER_BY_ARRIVAL}) AS {kind}_name
    FROM tag_rows WHERE kind = '{kind}' GROUP BY {key} lower(rtrim(tag, ' '))"""
    for kind in ("genre", "style")
    for table, key in ((f"{kind}s", ""), (f"release_{kind}s", "release_id,"))
)

LOAD_PAGES_INTO_DATABASE = f"""WITH {PAGE_ITEMS}, {ITEMS_BEFORE_FIRST_ERROR}, {NEW_ROWS}
SELECT table_name, collection_instance_id, release_id, artist_id, role, anv, genre_name,
    style_name, folder_id, date_added, rating, notes, title, year, country, released, thumb_url,
    cover_url, resource_url, name, join_text, last_updated_utc
FROM (
    SELECT 'collection_items' AS table_name, * FROM new_collection_items
    UNION ALL BY NAME SELECT 'releases' AS table_name, * FROM new_releases
    UNION ALL BY NAME SELECT 'artists' AS table_name, * FROM new_artists
    UNION ALL BY NAME
    SELECT 'release_artists' AS table_name, release_id, artist_id,
        first(role {_ORDER_BY_ARRIVAL}) AS role,
        first(anv {_ORDER_BY_ARRIVAL}) AS anv, last(join_text {_ORDER_BY_ARRIVAL}) AS join_text
    FROM credit_rows
    GROUP BY release_id, artist_id, lower(rtrim(role, ' ')), lower(rtrim(anv, ' '))
    {_NORMALIZED_TAGS})"""
