"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from waxledger.schema import STORED_TABLES, Table

LOAD_TIME = "TIMESTAMP '2025-07-01 00:00:00'"

ADDED_DATE = """CASE WHEN regexp_matches(date_added, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND date_added NOT LIKE '0000%'
                     THEN TRY_CAST(left(date_added, 10) AS DATE) END"""

DATED_ITEMS = f"dated_items AS (SELECT *, {ADDED_DATE} AS added FROM collection_items)"

APPEARANCES = (
    "appearances AS (SELECT DISTINCT release_id, artist_id FROM release_artists)"
)

RELEASE_TAGS = """release_tags AS (
    SELECT 'genre' AS kind, release_id, genre_name AS tag FROM release_genres
    UNION SELECT 'style', release_id, style_name FROM release_styles)"""

GENRE_PAIRS = "(SELECT DISTINCT * FROM release_genres)"


def utf16_length_sql(text: str) -> str:
    return rf"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


def _parse_integer_sql(value: str, sql_type: str = "BIGINT") -> str:
    text = f"({value} ->> '$')"
    return f"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {sql_type})
        WHEN json_type({value}) = 'DOUBLE' THEN TRY_CAST(trunc({text}::DOUBLE) AS {sql_type})
        WHEN json_type({value}) = 'BOOLEAN' THEN ({text} = 'true')::{sql_type}
        WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({text}, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST({text} AS {sql_type})
    END"""


def _array_elements_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') ELSE [] END"


_EXCEEDS_LENGTH_LIMIT = f"""{utf16_length_sql("date_added")} > 64 OR {utf16_length_sql("title")} > 512
    OR {utf16_length_sql("country")} > 128 OR {utf16_length_sql("released")} > 64
    OR {utf16_length_sql("thumb_url")} > 1024 OR {utf16_length_sql("cover_url")} > 1024
    OR {utf16_length_sql("resource_url")} > 1024
    OR len([c FOR c IN credits IF c.id IS NOT NULL AND (
        {utf16_length_sql("c.name")} > 512 OR {utf16_length_sql("c.role")} > 256
        OR {utf16_length_sql("c['join']")} > 64 OR {utf16_length_sql("c.anv")} > 512)]) > 0
    OR len([t FOR t IN list_concat(genre_list, style_list) IF {utf16_length_sql("t")} > 128]) > 0"""

# Defines the CTEs ``attempts``, ``present``, ``run_ends`` and ``pages_read``.
PAGES = """
documents AS (
    SELECT DISTINCT run_id, page, attempt, account AS page_account, fetched_at, status,
        CASE WHEN status = 200 AND json_valid(body)
             THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM api_pages),
attempts AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
             WHEN doc IS NULL THEN 'corrupt' ELSE 'usable' END AS outcome,
        CASE WHEN json_type(doc, '$.pagination.pages') IN ('BIGINT', 'UBIGINT')
             THEN (doc ->> '$.pagination.pages')::INT END AS declared_pages,
        CASE WHEN json_array_length(doc, '$.releases') > 0 THEN 'releases'
             WHEN json_array_length(doc, '$.results') > 0 THEN 'results' END AS item_source,
        CASE WHEN doc IS NOT NULL
             THEN coalesce(json_array_length(doc, '$.' || item_source), 0)::INT END AS item_count
    FROM documents),
present AS (
    SELECT * FROM attempts WHERE outcome = 'usable'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, page)),
run_ends AS (
    SELECT run_id, min(page) FILTER (page >= coalesce(declared_pages, page)) AS closing_page
    FROM present GROUP BY run_id),
pages_read AS (
    SELECT * FROM present JOIN run_ends USING (run_id)
    WHERE page <= coalesce(closing_page, page))"""

RAW_ITEMS = f"""{PAGES},
page_lists AS (
    SELECT run_id, page, json_extract(json_extract(doc, '$.' || item_source), '$[*]') AS elements
    FROM pages_read),
raw_items AS (
    SELECT run_id, page, (generate_subscripts(elements, 1) - 1)::INT AS pos,
        unnest(elements) AS item
    FROM page_lists)"""

# PAGE_ITEMS and FEED_ITEMS both define the ``items`` CTE, with the same columns.
PAGE_ITEMS = f"""{RAW_ITEMS},
typed_items AS (
    SELECT run_id, page, pos, item, info,
        {_parse_integer_sql("(item -> '$.id')")} AS collection_instance_id,
        {_parse_integer_sql("(item -> '$.folder_id')")} AS folder_id,
        {_parse_integer_sql("(info -> '$.id')")} AS release_id,
        item ->> '$.date_added' AS date_added,
        {_parse_integer_sql("(item -> '$.rating')", "INT")} AS rating,
        nullif((item -> '$.notes')::VARCHAR, 'null') AS notes,
        info ->> '$.title' AS title,
        CASE WHEN json_type(info, '$.year') IN ('BIGINT', 'UBIGINT', 'BOOLEAN')
               OR regexp_full_match((info -> '$.year')::VARCHAR, '"[0-9]+"')
             THEN {_parse_integer_sql("(info -> '$.year')", "INT")} END AS year,
        info ->> '$.country' AS country, info ->> '$.released' AS released,
        info ->> '$.thumb' AS thumb_url, info ->> '$.cover_image' AS cover_url,
        info ->> '$.resource_url' AS resource_url,
        [{{id: {_parse_integer_sql("(c -> '$.id')")}, id_text: (c ->> '$.id'), name: (c ->> '$.name'),
           role: (c ->> '$.role'), "join": (c ->> '$.join'), anv: (c ->> '$.anv')}}
         FOR c IN {_array_elements_sql("(info -> '$.artists')")}] AS credits,
        [(t ->> '$') FOR t IN {_array_elements_sql("(info -> '$.genres')")}] AS genre_list,
        [(t ->> '$') FOR t IN {_array_elements_sql("(info -> '$.styles')")}] AS style_list
    FROM (SELECT *, item -> '$.basic_information' AS info FROM raw_items)),
checked_items AS (
    SELECT *, coalesce(
        (collection_instance_id IS NULL AND (item ->> '$.id') IS NOT NULL)
        OR (release_id IS NULL AND (info ->> '$.id') IS NOT NULL)
        OR (folder_id IS NULL AND (item ->> '$.folder_id') IS NOT NULL)
        OR (rating IS NULL AND (item ->> '$.rating') IS NOT NULL)
        OR len([c FOR c IN credits IF c.id IS NULL AND c.id_text IS NOT NULL]) > 0
        OR json_type(info, '$.artists') NOT IN ('ARRAY', 'NULL')
        OR json_type(info, '$.genres') NOT IN ('ARRAY', 'NULL')
        OR json_type(info, '$.styles') NOT IN ('ARRAY', 'NULL'), false) AS has_bad_value
    FROM typed_items),
items AS (
    SELECT * EXCLUDE (item, info, has_bad_value), CASE
        WHEN (item ->> '$.id') IS NULL OR (info ->> '$.id') IS NULL THEN 'no_id'
        WHEN has_bad_value THEN 'bad_value'
        WHEN {_EXCEEDS_LENGTH_LIMIT} THEN 'too_long' END AS reason
    FROM checked_items)"""

FEED_ITEMS = f"""
typed_items AS (
    SELECT run_id, page, pos, account, fetched_at, id AS collection_instance_id, folder_id,
        info.id AS release_id, date_added, rating, notes, info.title AS title,
        CASE WHEN regexp_full_match(info.year, '[0-9]+')
             THEN TRY_CAST(info.year AS INT) END AS year,
        info.year AS year_text, info.country AS country, info.released AS released,
        info.thumb AS thumb_url, info.cover_image AS cover_url, info.resource_url AS resource_url,
        info.artists AS credits, info.genres AS genre_list, info.styles AS style_list
    FROM (SELECT DISTINCT *, basic_information AS info FROM item_feed)),
items AS (
    SELECT *, CASE WHEN collection_instance_id IS NULL OR release_id IS NULL THEN 'no_id'
                   WHEN {_EXCEEDS_LENGTH_LIMIT} THEN 'too_long' END AS reason
    FROM typed_items)"""

# Two alternative definitions of the ``loaded`` CTE, which selects the items to write to the tables.
VALID_ITEMS = "loaded AS (SELECT * FROM items WHERE reason IS NULL)"

ITEMS_BEFORE_FIRST_ERROR = """loaded AS (
    SELECT * FROM items QUALIFY count(reason) OVER (PARTITION BY run_id ORDER BY page, pos) = 0)"""

# Derives ``credit_rows``, ``tag_rows`` and a ``new_<table>`` CTE per stored table from ``loaded``.
NEW_ROWS = f"""
credit_rows AS (
    SELECT run_id, page, pos, list_pos, release_id, c.id AS artist_id, coalesce(c.name, '') AS name,
        coalesce(c.role, '') AS role, coalesce(c['join'], '') AS join_text,
        coalesce(c.anv, '') AS anv
    FROM (SELECT *, unnest(credits) AS c, (generate_subscripts(credits, 1) - 1)::INT AS list_pos
          FROM loaded)
    WHERE c.id IS NOT NULL),
tag_lists AS (
    SELECT run_id, page, pos, release_id, 'genre' AS kind, genre_list AS tags FROM loaded
    UNION ALL SELECT run_id, page, pos, release_id, 'style', style_list FROM loaded),
tag_rows AS (
    SELECT * FROM (
        SELECT * EXCLUDE (tags), unnest(tags) AS tag,
            (generate_subscripts(tags, 1) - 1)::INT AS list_pos
        FROM tag_lists)
    WHERE tag <> ''),
new_collection_items AS (
    SELECT DISTINCT ON (collection_instance_id) collection_instance_id, folder_id, release_id,
        date_added, rating, notes, {LOAD_TIME} AS last_updated_utc
    FROM loaded ORDER BY run_id DESC, page DESC, pos DESC),
new_releases AS (
    SELECT DISTINCT ON (release_id) release_id, title, year, country, released, thumb_url,
        cover_url, resource_url, {LOAD_TIME} AS last_updated_utc
    FROM loaded ORDER BY run_id DESC, page DESC, pos DESC),
new_artists AS (
    SELECT DISTINCT ON (artist_id) artist_id, name
    FROM credit_rows ORDER BY run_id DESC, page DESC, pos DESC, list_pos DESC),
new_release_artists AS (
    SELECT DISTINCT ON (release_id, artist_id, role, anv)
        release_id, artist_id, role, join_text, anv
    FROM credit_rows ORDER BY run_id DESC, page DESC, pos DESC, list_pos DESC),
new_release_genres AS (
    SELECT DISTINCT release_id, tag AS genre_name FROM tag_rows WHERE kind = 'genre'),
new_release_styles AS (
    SELECT DISTINCT release_id, tag AS style_name FROM tag_rows WHERE kind = 'style'),
new_genres AS (SELECT DISTINCT genre_name FROM new_release_genres),
new_styles AS (SELECT DISTINCT style_name FROM new_release_styles)"""


def _merged_table_cte(table: Table) -> str:
    stored, incoming = table.name, f"new_{table.name}"
    fallback, preferred = (stored, incoming) if table.values else (incoming, stored)
    return f""",
merged_{table.name} AS (
    SELECT * FROM {fallback} ANTI JOIN {preferred} USING ({", ".join(table.key)})
    UNION ALL BY NAME SELECT * FROM {preferred})"""


# Adds a ``merged_<table>`` CTE with the upsert result for each stored table.
MERGED_ROWS = NEW_ROWS + "".join(map(_merged_table_cte, STORED_TABLES))

MERGED_FEED = f"WITH {FEED_ITEMS}, {VALID_ITEMS}, {MERGED_ROWS}"

# Computes connected components. The edge list ``links (a, b)`` must be symmetric, with self-loops.
COMPONENTS = """components (node, lowest) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL SELECT b, min(changed.lowest)
    FROM components changed JOIN links ON a = changed.node
    JOIN recurring.components so_far ON b = so_far.node
    WHERE changed.lowest < so_far.lowest GROUP BY b)"""
