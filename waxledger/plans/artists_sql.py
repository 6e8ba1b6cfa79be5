"""DuckDB SQL reference queries for the ``artists`` reports."""

ARTIST_RELEASE_COUNTS = """
SELECT name AS artist, count(DISTINCT release_id) AS release_count
FROM release_artists JOIN artists USING (artist_id)
GROUP BY name ORDER BY release_count DESC, artist NULLS FIRST"""

ARTISTS_PER_YEAR = """
SELECT year, count(DISTINCT artist_id) AS artist_count, count(DISTINCT release_id) AS release_count
FROM release_artists JOIN releases USING (release_id) GROUP BY year"""

ARTIST_ROLES = """
SELECT artist_id, name AS artist, role, count(DISTINCT release_id) AS release_count
FROM release_artists JOIN artists USING (artist_id) GROUP BY ALL"""

ARTIST_NAME_VARIATIONS = """WITH totals AS (
    SELECT artist_id, count(DISTINCT release_id) AS n FROM release_artists GROUP BY artist_id)
SELECT artist_id, anv, name AS artist, count(DISTINCT release_id) AS release_count,
    count(DISTINCT release_id) / n AS share
FROM release_artists JOIN artists USING (artist_id) JOIN totals USING (artist_id)
WHERE anv <> '' GROUP BY artist_id, anv, name, n"""

TOP_ARTISTS_PER_GENRE = """WITH counts AS (
    SELECT genre_name, artist_id, name, count(DISTINCT collection_instance_id) AS item_count
    FROM collection_items JOIN release_genres USING (release_id)
    JOIN release_artists USING (release_id) JOIN artists USING (artist_id)
    GROUP BY ALL)
SELECT genre_name,
    (row_number() OVER (PARTITION BY genre_name ORDER BY item_count DESC, artist_id))::INT AS rank,
    artist_id, name AS artist, item_count
FROM counts QUALIFY rank <= 10"""
