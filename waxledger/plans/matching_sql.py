"""DuckDB SQL equivalents of the ``matching`` plans. The similarity joins use brute force."""

from waxledger.plans.common_sql import APPEARANCES, COMPONENTS

ARTIST_NAMESAKES = """
SELECT artist_id, name, count(*) OVER (PARTITION BY name) AS artists_with_name,
    (SELECT count(DISTINCT release_id) FROM release_artists c WHERE c.artist_id = a.artist_id)
        AS release_count,
    (SELECT count(DISTINCT release_id) FROM release_artists JOIN artists o USING (artist_id)
     WHERE o.name = a.name) AS name_release_count
FROM artists a WHERE name <> '' QUALIFY artists_with_name > 1"""

DUPLICATE_RELEASES = f"""WITH {APPEARANCES},
line_ups AS (SELECT release_id, list_sort(list(artist_id)) AS line_up FROM appearances GROUP BY ALL)
SELECT release_id, min(release_id) OVER record AS group_id, count(*) OVER record AS group_size,
    min(year) FILTER (year > 0) OVER record AS first_year
FROM releases JOIN line_ups USING (release_id) WHERE trim(title, ' ') <> ''
WINDOW record AS (PARTITION BY lower(trim(title, ' ')), line_up) QUALIFY group_size > 1"""

ARTIST_ALIAS_GROUPS = f"""WITH RECURSIVE labels AS (
    SELECT artist_id, lower(trim(name, ' ')) AS label FROM artists
    UNION SELECT artist_id, lower(trim(anv, ' '))
    FROM release_artists SEMI JOIN artists USING (artist_id)),
links AS (
    SELECT x.artist_id AS a, y.artist_id AS b
    FROM labels x JOIN labels y USING (label) WHERE label <> ''
    UNION SELECT artist_id, artist_id FROM artists),
{COMPONENTS}
SELECT node AS artist_id, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_size
FROM components"""

SIMILAR_FOLDERS = """WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY folder_id) AS size
    FROM (SELECT DISTINCT folder_id, release_id FROM collection_items) QUALIFY size >= 5)
SELECT a.folder_id AS folder_a, b.folder_id AS folder_b, count(*) AS shared_releases,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM holdings a JOIN holdings b ON a.release_id = b.release_id AND a.folder_id < b.folder_id
GROUP BY a.folder_id, b.folder_id, a.size, b.size HAVING similarity >= 0.6"""

SIMILAR_TITLES = """WITH titles AS (SELECT DISTINCT lower(trim(title, ' ')) AS title FROM releases),
sets AS (
    SELECT title,
        list_distinct([substring(title, n, 3) FOR n IN range(1, length(title) - 1)]) AS grams
    FROM titles),
grams AS (SELECT title, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT a.title AS title_a, b.title AS title_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.title < b.title
GROUP BY a.title, b.title, a.size, b.size HAVING similarity >= 0.8"""
