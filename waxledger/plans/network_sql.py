"""DuckDB SQL equivalents of the ``network`` plans that can be expressed in SQL."""

from waxledger.plans.common_sql import APPEARANCES, COMPONENTS

_COLLABORATION_EDGES = f"""{APPEARANCES},
links AS (
    SELECT DISTINCT x.artist_id AS a, y.artist_id AS b
    FROM appearances x JOIN appearances y USING (release_id))"""

ARTIST_COLLABORATIONS = f"""WITH {APPEARANCES}
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS release_count,
    min(year) FILTER (year > 0) AS first_year, max(year) FILTER (year > 0) AS last_year
FROM appearances a JOIN appearances b USING (release_id) LEFT JOIN releases USING (release_id)
WHERE a.artist_id < b.artist_id GROUP BY ALL"""

ARTIST_COMPONENTS = f"""WITH RECURSIVE {_COLLABORATION_EDGES}, {COMPONENTS}
SELECT node AS artist_id, lowest AS component_id,
    count(*) OVER (PARTITION BY lowest) AS component_size
FROM components"""

ARTIST_SEPARATION = f"""WITH RECURSIVE {_COLLABORATION_EDGES},
start AS (SELECT artist_id FROM appearances GROUP BY ALL ORDER BY count(*) DESC, artist_id LIMIT 1),
reached (node, hops) USING KEY (node) AS (
    SELECT artist_id, 0 FROM start
    UNION ALL SELECT DISTINCT b, hops + 1 FROM reached JOIN links ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.reached))
SELECT artist_id, (FROM start) AS start_id, hops
FROM (SELECT DISTINCT artist_id FROM appearances) LEFT JOIN reached ON node = artist_id"""
