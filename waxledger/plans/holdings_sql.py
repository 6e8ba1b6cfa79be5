"""DuckDB reference queries for ``holdings``."""

from waxledger.plans.common_sql import DATED_ITEMS, GENRE_PAIRS

TOP_RATED_RELEASES = """WITH rated AS (
    SELECT release_id, title, year, count(*) AS item_count,
        count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_count,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM collection_items JOIN releases USING (release_id) GROUP BY ALL HAVING rated_count >= 5)
SELECT (row_number() OVER (ORDER BY avg_rating DESC, rated_count DESC, release_id))::INT AS rank, *
FROM rated ORDER BY rank LIMIT 100"""

FOLDER_SUMMARY = f"""WITH {DATED_ITEMS},
folders AS (
    SELECT folder_id, count(*) AS item_count, count(DISTINCT release_id) AS release_count,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
        min(added) AS first_added, max(added) AS last_added
    FROM dated_items GROUP BY folder_id),
leaders AS (
    SELECT DISTINCT ON (folder_id) folder_id, genre_name
    FROM collection_items JOIN {GENRE_PAIRS} USING (release_id)
    GROUP BY folder_id, genre_name ORDER BY count(*) DESC, genre_name)
SELECT f.*, genre_name AS top_genre
FROM folders f LEFT JOIN leaders l ON f.folder_id IS NOT DISTINCT FROM l.folder_id"""

SPARE_COPIES = f"""WITH {DATED_ITEMS}
SELECT folder_id, release_id, title, count(*) AS copies,
    first(collection_instance_id ORDER BY added NULLS LAST, collection_instance_id) AS first_copy_id
FROM dated_items LEFT JOIN releases USING (release_id)
WHERE folder_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

NOTE_FIELD_VALUES = """WITH documents AS (
    SELECT collection_instance_id, CASE WHEN json_valid(notes) THEN notes::JSON END AS doc
    FROM collection_items),
entries AS (
    SELECT collection_instance_id, doc AS entry FROM documents
    UNION ALL SELECT collection_instance_id, unnest(doc -> '$[*]') FROM documents)
SELECT CASE WHEN json_type(entry, '$.field_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.field_id' AS BIGINT) END AS field_id,
    CASE WHEN json_type(entry, '$.value') = 'VARCHAR' THEN entry ->> '$.value' END AS value,
    count(DISTINCT collection_instance_id) AS item_count
FROM entries WHERE json_type(entry) = 'OBJECT' GROUP BY ALL"""

ADDING_SESSIONS = f"""WITH {DATED_ITEMS},
zoned AS (
    SELECT folder_id, release_id, TRY_CAST(left(date_added, 19) AS TIMESTAMP) AS wall_clock,
        CASE date_added[20] WHEN '-' THEN -1 ELSE 1 END * coalesce(
            TRY_CAST(date_added[21:22] AS INT) * 60 + TRY_CAST(date_added[24:25] AS INT), 0
        ) AS ahead
    FROM dated_items
    WHERE folder_id IS NOT NULL AND added IS NOT NULL AND regexp_full_match(
        date_added[11:], 'T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9][0-9]:[0-5][0-9])')),
timed AS (
    SELECT folder_id, release_id, wall_clock - to_minutes(ahead) AS moment
    FROM zoned WHERE abs(ahead) <= 18 * 60),
paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY folder_id ORDER BY moment) + to_seconds(1800)
        AS after_pause
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY folder_id ORDER BY moment) AS sitting
    FROM paused)
SELECT folder_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS item_count,
    count(DISTINCT release_id) AS release_count
FROM numbered GROUP BY folder_id, sitting"""
