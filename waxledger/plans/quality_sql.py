"""DuckDB SQL equivalents of the ``quality`` plans."""

from waxledger.plans.common_sql import (
    ADDED_DATE,
    FEED_ITEMS,
    VALID_ITEMS,
    NEW_ROWS,
    RELEASE_TAGS,
    utf16_length_sql,
)
from waxledger.schema import (
    ARTISTS,
    COLLECTION_ITEMS,
    RELEASE_ARTISTS,
    RELEASE_GENRES,
    RELEASE_STYLES,
    RELEASES,
    STORED_TABLES,
    UPDATABLE_TABLES,
    Field,
    Table,
)

_SOURCE_CTE_BY_TABLE = {
    COLLECTION_ITEMS: "items",
    RELEASES: "items",
    ARTISTS: "credit_rows",
    RELEASE_ARTISTS: "credit_rows",
    RELEASE_GENRES: "(SELECT release_id, tag AS genre_name FROM tag_rows WHERE kind = 'genre')",
    RELEASE_STYLES: "(SELECT release_id, tag AS style_name FROM tag_rows WHERE kind = 'style')",
}


def _build_violation_queries(table: Table) -> list[str]:
    non_null_key_filter = (
        f"FILTER ({' AND '.join(f'{name} IS NOT NULL' for name in table.key)})"
    )
    distinct_key_count = (
        f"count(DISTINCT ({', '.join(table.key)})) {non_null_key_filter}"
    )
    violation_counts = {
        ("*", "key"): f"count(*) {non_null_key_filter} - {distinct_key_count}"
    }
    for field in table.fields:
        if field.name in ("collection_instance_id", "release_id"):
            violation_counts[field.name, "not_null"] = (
                f"count(*) FILTER ({field.name} IS NULL)"
            )
        if field.limit:
            is_too_long = f"{utf16_length_sql(field.name)} > {field.limit}"
            violation_counts[field.name, "length"] = f"count(*) FILTER ({is_too_long})"
    return [
        f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
    {count_expr} AS violations FROM {_SOURCE_CTE_BY_TABLE[table]}"""
        for (column, rule), count_expr in violation_counts.items()
    ]


CHECK_CONSTRAINTS = (
    f"WITH {FEED_ITEMS}, loaded AS (FROM items), {NEW_ROWS}"
    + " UNION ALL ".join(
        query
        for table in _SOURCE_CTE_BY_TABLE
        for query in _build_violation_queries(table)
    )
)

_RELEASE_CHILD_TABLES = (
    "collection_items",
    "release_artists",
    "release_genres",
    "release_styles",
)
_FOREIGN_KEYS = [
    *((child, "release_id", "releases") for child in _RELEASE_CHILD_TABLES),
    ("release_artists", "artist_id", "artists"),
    ("release_genres", "genre_name", "genres"),
    ("release_styles", "style_name", "styles"),
]
_ROW_COUNT_CHECKS = {
    **{f"rows:{table.name}": table.name for table in STORED_TABLES},
    **{
        f"orphan:{child}.{key}": f"{child} ANTI JOIN {parent} USING ({key})"
        for child, key, parent in _FOREIGN_KEYS
    },
    **{
        f"releases_without:{child}": f"releases ANTI JOIN {child} USING (release_id)"
        for child in _RELEASE_CHILD_TABLES
    },
    "unused:artists": "artists ANTI JOIN release_artists USING (artist_id)",
    "bad_date:collection_items": (
        f"collection_items WHERE date_added IS NOT NULL AND ({ADDED_DATE}) IS NULL"
    ),
}

LOAD_SANITY_CHECK = "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n FROM {from_clause}"
    for name, from_clause in _ROW_COUNT_CHECKS.items()
)

MISSING_RELEASES = f"""WITH mentioned AS (
    {" UNION ".join(f"SELECT release_id AS id FROM {child}" for child in _RELEASE_CHILD_TABLES)})
SELECT id AS release_id,
    (SELECT count(*) FROM collection_items WHERE release_id = id) AS item_count,
    (SELECT count(*) FROM release_artists WHERE release_id = id) AS credit_count,
    (SELECT count(*) FROM release_genres WHERE release_id = id) AS genre_count,
    (SELECT count(*) FROM release_styles WHERE release_id = id) AS style_count
FROM mentioned WHERE id NOT IN (SELECT release_id FROM releases)"""


def _column_completeness_sql(table: Table, field: Field) -> str:
    is_blank = f"trim({field.name}, ' ') = ''" if field.is_text else "false"
    is_zero = f"{field.name} = 0" if field.is_integer else "false"
    return f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({field.name} IS NULL) AS null_count, count(*) FILTER ({is_blank}) AS blank_count,
    count(*) FILTER ({is_zero}) AS zero_count, count(DISTINCT {field.name}) AS distinct_count
FROM {table.name}"""


COLUMN_COMPLETENESS = " UNION ALL ".join(
    _column_completeness_sql(table, field)
    for table in UPDATABLE_TABLES
    for field in table.fields
)

RELEASE_DATE_CHECK = """WITH graded AS (
    SELECT *, CASE
        WHEN coalesce(released, '') = '' THEN 'missing'
        WHEN released LIKE '0000%' THEN 'invalid'
        WHEN regexp_full_match(released, '[0-9]{4}(-00){0,2}') THEN 'year'
        WHEN regexp_full_match(released, '[0-9]{4}-(0[1-9]|1[0-2])(-00)?') THEN 'month'
        WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND TRY_CAST(released AS DATE) IS NOT NULL THEN 'day'
        ELSE 'invalid' END AS date_precision
    FROM releases)
SELECT release_id, date_precision,
    (CASE date_precision WHEN 'day' THEN released WHEN 'month' THEN left(released, 7) || '-01'
                         WHEN 'year' THEN left(released, 4) || '-01-01' END)::DATE AS release_date,
    year(release_date) <> nullif(year, 0) AS year_conflict
FROM graded"""

REPEATED_ITEM_IDS = f"""WITH {FEED_ITEMS}
SELECT run_id, collection_instance_id, count(*) AS occurrences, min(page) AS first_page,
    max(page) AS last_page,
    count(DISTINCT (folder_id, release_id, date_added, rating, notes)) > 1 AS conflicting
FROM items WHERE collection_instance_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

RELEASE_CONFLICTS = f"""WITH {FEED_ITEMS}, {VALID_ITEMS},
cells AS (
    SELECT run_id, page, pos, release_id,
        unnest(['title', 'year', 'country', 'released', 'thumb', 'cover_image', 'resource_url'])
            AS field,
        unnest([title, year_text, country, released, thumb_url, cover_url, resource_url]) AS value
    FROM loaded),
decided AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY release_id, field ORDER BY run_id DESC, page DESC, pos DESC) AS winning_value
    FROM cells)
SELECT release_id, field, count(DISTINCT [value]) AS value_count, winning_value,
    count(*) FILTER (value IS NOT DISTINCT FROM winning_value) AS winning_count,
    count(*) AS occurrences
FROM decided GROUP BY ALL HAVING value_count > 1"""

STALE_LINKS = f"""WITH {FEED_ITEMS},
loaded AS (
    SELECT DISTINCT ON (release_id) * FROM items WHERE reason IS NULL
    ORDER BY run_id DESC, page DESC, pos DESC),
{NEW_ROWS}, {RELEASE_TAGS}
SELECT 'credit' AS kind, release_id, artist_id, role, anv, NULL::VARCHAR AS tag
FROM release_artists SEMI JOIN loaded USING (release_id)
ANTI JOIN credit_rows USING (release_id, artist_id, role, anv)
UNION ALL SELECT kind, release_id, NULL, NULL, NULL, tag
FROM release_tags SEMI JOIN loaded USING (release_id)
ANTI JOIN tag_rows USING (kind, release_id, tag)"""
