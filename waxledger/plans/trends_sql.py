"""DuckDB SQL equivalents of the reports in ``trends``."""

from waxledger.plans.common_sql import DATED_ITEMS, GENRE_PAIRS

ACQUISITION_TREND = f"""WITH {DATED_ITEMS},
months AS (
    SELECT date_trunc('month', added)::DATE AS month, count(*) AS items_added
    FROM dated_items GROUP BY ALL)
SELECT *, (SELECT sum(e.items_added) FROM months e WHERE e.month <= m.month)::BIGINT AS items_total
FROM months m"""

GENRE_SHARE_BY_YEAR = f"""WITH {DATED_ITEMS},
counted AS (
    SELECT release_id, year(added)::INT AS added_year, count(*) OVER (PARTITION BY year(added)) AS n
    FROM dated_items WHERE added IS NOT NULL),
shares AS (
    SELECT added_year, genre_name, count(*) AS item_count, count(*) / n AS share
    FROM counted JOIN {GENRE_PAIRS} USING (release_id) GROUP BY added_year, genre_name, n)
SELECT s.*, p.share AS previous_share
FROM shares s
LEFT JOIN shares p ON p.genre_name = s.genre_name AND p.added_year = s.added_year - 1"""

NEW_ARTISTS_PER_MONTH = f"""WITH {DATED_ITEMS},
active AS (
    SELECT DISTINCT artist_id, date_trunc('month', added)::DATE AS month
    FROM dated_items JOIN release_artists USING (release_id) WHERE added IS NOT NULL),
debuts AS (SELECT artist_id, min(month) AS debut FROM active GROUP BY artist_id)
SELECT month, count(*) FILTER (debut = month) AS new_artists,
    count(*) FILTER (debut < month) AS returning_artists,
    (SELECT count(*) FROM debuts d WHERE d.debut <= active.month) AS artists_total
FROM active JOIN debuts USING (artist_id) GROUP BY month"""
