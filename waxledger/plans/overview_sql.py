"""DuckDB SQL equivalents of the ``overview`` plans."""

from waxledger.plans.common_sql import DATED_ITEMS

_RELEASE_DETAILS = """described AS (
    SELECT release_id, title, year,
        (SELECT string_agg(name, ', ' ORDER BY name)
         FROM release_artists c JOIN artists USING (artist_id)
         WHERE c.release_id = r.release_id) AS artists,
        (SELECT string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name)
         FROM release_genres g WHERE g.release_id = r.release_id) AS genres,
        (SELECT string_agg(DISTINCT style_name, ', ' ORDER BY style_name)
         FROM release_styles s WHERE s.release_id = r.release_id) AS styles
    FROM releases r)"""

_ORDER_BY_NEWEST = """
ORDER BY 5 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST"""

COLLECTION_OVERVIEW = f"""WITH {DATED_ITEMS}, {_RELEASE_DETAILS}
SELECT title, year, artists, genres, added AS date_added
FROM dated_items JOIN described USING (release_id)
{_ORDER_BY_NEWEST} LIMIT 100"""

RECENT_ADDITIONS = f"""WITH {DATED_ITEMS}
SELECT title, year, string_agg(DISTINCT name, ', ' ORDER BY name) AS artists,
    string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres, min(added) AS date_added
FROM dated_items i JOIN releases USING (release_id)
LEFT JOIN release_artists USING (release_id) LEFT JOIN artists USING (artist_id)
LEFT JOIN release_genres USING (release_id)
GROUP BY title, year, i.date_added
{_ORDER_BY_NEWEST} LIMIT 50"""

COLLECTION_VIEW = f"""WITH {DATED_ITEMS}, {_RELEASE_DETAILS}
SELECT collection_instance_id, release_id, title, year, artists, genres, styles, added AS date_added
FROM dated_items JOIN described USING (release_id)"""

RELEASE_CATALOG = f"""WITH {_RELEASE_DETAILS}
SELECT *, (SELECT count(*) FROM collection_items i WHERE i.release_id = d.release_id) AS copies
FROM described d"""
