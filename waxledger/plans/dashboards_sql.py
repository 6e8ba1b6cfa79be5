"""DuckDB reference queries for ``dashboards``."""

from waxledger.plans.common_sql import DATED_ITEMS, GENRE_PAIRS

DASHBOARD_EXTRACT = f"""WITH {DATED_ITEMS}
SELECT collection_instance_id, release_id, title, year, added AS date_added, artist_id, role, anv,
    name AS artist, genre_name
FROM dated_items JOIN releases USING (release_id)
LEFT JOIN release_artists USING (release_id) LEFT JOIN artists USING (artist_id)
LEFT JOIN {GENRE_PAIRS} USING (release_id)"""

DASHBOARD_TOTALS = """WITH facts AS (
    SELECT collection_instance_id, release_id, genre_name, country,
        CASE WHEN year > 0 THEN year // 10 * 10 END AS decade,
        CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars
    FROM collection_items JOIN releases USING (release_id)
    LEFT JOIN release_genres USING (release_id)),
placed AS (
    SELECT grouping(genre_name) = 0 AS by_genre, grouping(decade) = 0 AS by_decade,
        grouping(country) = 0 AS by_country, genre_name, decade, country, release_id, stars
    FROM facts
    GROUP BY collection_instance_id, release_id, stars, CUBE (genre_name, decade, country))
SELECT by_genre, by_decade, by_country, genre_name, decade, country, count(*) AS item_count,
    count(DISTINCT release_id) AS release_count, avg(stars) AS avg_rating
FROM placed GROUP BY ALL"""
