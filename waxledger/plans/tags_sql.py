"""DuckDB SQL equivalents of the reports in ``tags``."""

from waxledger.plans.common_sql import RELEASE_TAGS

GENRE_RELEASE_COUNTS = """
SELECT genre_name, count(DISTINCT release_id) AS release_count
FROM release_genres GROUP BY genre_name ORDER BY release_count DESC, genre_name"""

TAG_DISTRIBUTION = f"""WITH {RELEASE_TAGS}
SELECT kind, tag, count(*) AS item_count, count(DISTINCT release_id) AS release_count,
    count(*) / (SELECT count(*) FROM collection_items) AS share
FROM collection_items JOIN release_tags USING (release_id) GROUP BY kind, tag"""

RELEASE_COUNTS_FOLDED = f"""WITH {RELEASE_TAGS},
names AS (
    FROM release_tags
    UNION ALL SELECT 'artist', release_id, name FROM release_artists JOIN artists USING (artist_id))
SELECT kind, min(tag) AS name, count(DISTINCT tag) AS spellings,
    count(DISTINCT release_id) AS release_count
FROM names GROUP BY kind, lower(rtrim(tag, ' '))"""

STYLE_PAIRS = """WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY style_name) AS size
    FROM (SELECT DISTINCT * FROM release_styles))
SELECT a.style_name AS style_a, b.style_name AS style_b, count(*) AS release_count,
    count(*) * (SELECT count(DISTINCT release_id) FROM release_styles) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.release_id = b.release_id AND a.style_name < b.style_name
GROUP BY a.style_name, b.style_name, a.size, b.size HAVING count(*) >= 2"""
