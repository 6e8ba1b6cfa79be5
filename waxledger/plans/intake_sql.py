"""DuckDB reference queries for ``intake``."""

from waxledger.plans.common_sql import (
    VALID_ITEMS,
    ITEMS_BEFORE_FIRST_ERROR,
    NEW_ROWS,
    PAGE_ITEMS,
    PAGES,
    RAW_ITEMS,
)

SCAN_PAGES = f"""WITH {PAGES}
SELECT run_id, page, attempt, outcome, declared_pages, item_source, item_count FROM attempts"""

QUARANTINE_ITEMS = f"""WITH {PAGE_ITEMS}
SELECT run_id, page, pos, reason FROM items WHERE reason IS NOT NULL"""

BOUND_PAGES = f"""WITH {PAGES}
SELECT run_id, page, attempt, fetched_at, declared_pages, item_count, closing_page,
    coalesce(page > closing_page, false) AS stray
FROM present JOIN run_ends USING (run_id)"""

RUN_COMPLETENESS = f"""WITH {PAGES},
runs AS (
    SELECT run_id, count(*) FILTER (outcome <> 'usable') AS failed_attempts,
        count(DISTINCT page) FILTER (outcome = 'usable') AS pages_present
    FROM attempts GROUP BY run_id),
counted AS (SELECT run_id, count(*) AS n FROM pages_read GROUP BY run_id)
SELECT run_id, closing_page, coalesce(n, 0) AS pages_read,
    pages_present - coalesce(n, 0) AS pages_stray, failed_attempts,
    coalesce(n = closing_page, false) AS complete
FROM runs LEFT JOIN run_ends USING (run_id) LEFT JOIN counted USING (run_id)"""

MISSING_PAGES = f"""WITH {PAGES},
reach AS (
    SELECT run_id, coalesce(max(closing_page), arg_max(declared_pages, page), 1) AS last_page
    FROM (SELECT DISTINCT run_id FROM api_pages) LEFT JOIN pages_read USING (run_id)
    GROUP BY run_id),
expected AS (SELECT run_id, unnest(generate_series(1, last_page)) AS page FROM reach),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY run_id ORDER BY page) AS island
    FROM expected ANTI JOIN present USING (run_id, page))
SELECT run_id, min(page)::INT AS first_page, max(page)::INT AS last_page
FROM missing GROUP BY run_id, island"""

ACCOUNT_FRESHNESS = f"""WITH {PAGES},
whole AS (
    SELECT run_id, max(fetched_at) AS ended_at, sum(item_count)::BIGINT AS items
    FROM pages_read GROUP BY run_id, closing_page HAVING count(*) = closing_page),
accounts AS (
    SELECT account, count(DISTINCT a.run_id) AS run_count, max(a.run_id) AS latest,
        count(DISTINCT w.run_id) AS complete_runs, max(w.run_id) AS latest_whole
    FROM api_pages a LEFT JOIN whole w ON a.run_id = w.run_id GROUP BY account)
SELECT account, run_count, complete_runs, latest_whole AS last_complete_run_id,
    ended_at AS last_complete_at, items AS item_count,
    latest IS NOT DISTINCT FROM latest_whole AS is_current
FROM accounts LEFT JOIN whole ON run_id = latest_whole"""

FETCH_RELIABILITY = f"""WITH {PAGES},
placed AS (
    SELECT *, (min(fetched_at) OVER own_page)::DATE AS day,
        min(attempt) FILTER (outcome = 'usable') OVER own_page AS first_usable
    FROM attempts WINDOW own_page AS (PARTITION BY run_id, page))
SELECT day, count(DISTINCT (run_id, page)) AS pages,
    count(DISTINCT (run_id, page)) FILTER (first_usable > 1) AS pages_retried,
    count(DISTINCT (run_id, page)) FILTER (first_usable IS NULL) AS pages_lost,
    count(*) AS attempts, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (outcome = 'timeout') AS timeouts,
    count(*) FILTER (outcome = 'corrupt') AS corrupt_bodies
FROM placed GROUP BY day"""

NORMALIZE_COLLECTION_ITEMS = f"""WITH {PAGE_ITEMS}, {VALID_ITEMS}
SELECT run_id, page, pos, collection_instance_id, folder_id, release_id, date_added, rating, notes
FROM loaded"""

NORMALIZE_RELEASES = f"""WITH {PAGE_ITEMS}, {VALID_ITEMS}
SELECT run_id, page, pos, release_id, title, year, country, released, thumb_url, cover_url,
    resource_url
FROM loaded"""

EXPLODE_CREDITS = f"""WITH {PAGE_ITEMS}, {VALID_ITEMS}, {NEW_ROWS}
SELECT run_id, page, pos, list_pos AS credit_pos, release_id, artist_id, name, role, join_text, anv
FROM credit_rows"""

EXPLODE_TAGS = f"""WITH {PAGE_ITEMS}, {VALID_ITEMS}, {NEW_ROWS}
SELECT run_id, page, pos, kind, list_pos AS tag_pos, release_id, tag FROM tag_rows"""

LOAD_SUMMARY = f"""WITH {PAGE_ITEMS}, {ITEMS_BEFORE_FIRST_ERROR},
seen AS (
    SELECT run_id, count(*) AS n_read, min([page, pos]) FILTER (reason IS NOT NULL) AS stop
    FROM items GROUP BY run_id),
taken AS (
    SELECT run_id, count(*) AS n_loaded, count(DISTINCT collection_instance_id) AS n_items,
        count(DISTINCT release_id) AS n_releases
    FROM loaded GROUP BY run_id)
SELECT run_id, coalesce(n_read, 0) AS items_read, coalesce(n_loaded, 0) AS items_loaded,
    coalesce(n_items, 0) AS distinct_items, coalesce(n_releases, 0) AS distinct_releases,
    stop[1] AS stop_page, stop[2] AS stop_pos
FROM (SELECT DISTINCT run_id FROM api_pages)
LEFT JOIN seen USING (run_id) LEFT JOIN taken USING (run_id)"""

PAGE_FIELD_PROFILE = f"""WITH {RAW_ITEMS},
objects AS (
    SELECT 'item' AS level, item AS object FROM raw_items
    UNION ALL SELECT 'release', item -> '$.basic_information' FROM raw_items
    UNION ALL SELECT 'credit', unnest(item -> '$.basic_information.artists[*]') FROM raw_items),
layout (level, names) AS (VALUES
    ('item', ['id', 'folder_id', 'date_added', 'rating', 'notes', 'basic_information']),
    ('release', ['id', 'title', 'year', 'country', 'released', 'thumb', 'cover_image',
                 'resource_url', 'artists', 'genres', 'styles']),
    ('credit', ['id', 'name', 'role', 'join', 'anv']))
SELECT level, member.key AS field,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(*) AS occurrences, list_contains(names, member.key) AS known
FROM (SELECT * FROM objects WHERE json_type(object) = 'OBJECT') JOIN layout USING (level),
    LATERAL json_each(object) AS member
GROUP BY ALL"""

BUILD_ITEM_FEED = f"""WITH {PAGE_ITEMS}
SELECT run_id, page, pos, page_account AS account, fetched_at, collection_instance_id AS id,
    folder_id, date_added, rating, notes, release_id, title, info ->> '$.year' AS year, country,
    released, thumb_url AS thumb, cover_url AS cover_image, resource_url,
    CASE WHEN json_type(info, '$.artists') = 'ARRAY' THEN [
        CASE WHEN json_type(info, '$.artists[' || (n - 1) || ']') = 'OBJECT'
             THEN {{id: c.id, name: c.name, role: c.role, "join": c['join'], anv: c.anv}} END
        FOR c, n IN credits] END AS artists,
    CASE WHEN json_type(info, '$.genres') = 'ARRAY' THEN genre_list END AS genres,
    CASE WHEN json_type(info, '$.styles') = 'ARRAY' THEN style_list END AS styles
FROM checked_items JOIN pages_read USING (run_id, page)
WHERE NOT has_bad_value"""
