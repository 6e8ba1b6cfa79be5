"""DuckDB SQL equivalents of the ``merging`` plans."""

from waxledger.plans.common_sql import MERGED_FEED, RELEASE_TAGS
from waxledger.schema import UPDATABLE_TABLES, Table

UPSERT_RELEASES = f"{MERGED_FEED} SELECT * FROM merged_releases"

UPSERT_COLLECTION_ITEMS = f"{MERGED_FEED} SELECT * FROM merged_collection_items"

UPSERT_ARTISTS = f"{MERGED_FEED} SELECT * FROM merged_artists"

UPSERT_RELEASE_ARTISTS = f"{MERGED_FEED} SELECT * FROM merged_release_artists"

MERGE_TAG_NAMES = f"""{MERGED_FEED}
SELECT 'genre' AS kind, genre_name AS tag, genre_name NOT IN (FROM genres) AS inserted
FROM merged_genres
UNION ALL SELECT 'style', style_name, style_name NOT IN (FROM styles) FROM merged_styles"""

MERGE_RELEASE_TAGS = f"""{MERGED_FEED}, {RELEASE_TAGS}
SELECT *, false AS inserted FROM release_tags
UNION ALL SELECT *, true
FROM (SELECT kind, release_id, tag FROM tag_rows EXCEPT FROM release_tags)"""

MERGE_RELEASE_TAGS_FOLDED = f"""{MERGED_FEED}, {RELEASE_TAGS},
firsts AS (
    SELECT DISTINCT ON (kind, release_id, lower(rtrim(tag, ' '))) kind, release_id, tag
    FROM tag_rows ORDER BY run_id, page, pos, list_pos)
SELECT *, false AS inserted FROM release_tags
UNION ALL SELECT f.*, true FROM firsts f ANTI JOIN release_tags s
    ON f.kind = s.kind AND f.release_id = s.release_id
   AND lower(rtrim(f.tag, ' ')) = lower(rtrim(s.tag, ' '))"""


def _merge_effects_sql(table: Table) -> str:
    values_match = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM n.{name}" for name in table.values
    )
    return f"""
SELECT '{table.name}' AS table_name, count(*) FILTER (is_stored IS NULL) AS to_insert,
    count(*) FILTER (is_stored AND is_new AND NOT ({values_match})) AS to_change,
    count(*) FILTER (is_stored AND is_new AND {values_match}) AS unchanged,
    count(*) FILTER (is_new IS NULL) AS untouched
FROM (SELECT *, true AS is_stored FROM {table.name}) s
FULL JOIN (SELECT *, true AS is_new FROM new_{table.name}) n USING ({", ".join(table.key)})"""


MERGE_PREVIEW = MERGED_FEED + " UNION ALL ".join(
    map(_merge_effects_sql, UPDATABLE_TABLES)
)
