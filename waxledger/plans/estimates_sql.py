"""DuckDB reference queries that compute exact results for ``estimates``."""

from waxledger.plans.common_sql import APPEARANCES, DATED_ITEMS, GENRE_PAIRS

EXACT_DISTINCT_COUNTS = f"""WITH {DATED_ITEMS}
SELECT genre_name, year(added)::INT AS added_year,
    count(DISTINCT collection_instance_id) AS item_count,
    count(DISTINCT release_id) AS release_count, count(DISTINCT artist_id) AS artist_count
FROM dated_items JOIN {GENRE_PAIRS} USING (release_id) LEFT JOIN release_artists USING (release_id)
GROUP BY ALL"""

APPROX_RELEASE_AGE = f"""WITH {DATED_ITEMS},
aged AS (
    SELECT genre_name, count(*) AS item_count, list_sort(list((year(added) - year)::INT)) AS ages
    FROM dated_items JOIN releases USING (release_id) JOIN {GENRE_PAIRS} USING (release_id)
    WHERE added IS NOT NULL AND year > 0 GROUP BY genre_name)
SELECT genre_name, item_count, ages[(item_count + 9) // 10] AS age_p10,
    ages[(item_count + 1) // 2] AS age_p50, ages[(9 * item_count + 9) // 10] AS age_p90
FROM aged"""

APPROX_FREQUENT_ARTISTS = f"""WITH {APPEARANCES}
SELECT artist_id, count(*) AS item_count FROM collection_items JOIN appearances USING (release_id)
GROUP BY artist_id HAVING count(*) >= 0.002 * (SELECT count(*) FROM collection_items)"""
