"""DuckDB SQL equivalent of the ``pruning`` plan."""

from waxledger.plans.common_sql import PAGE_ITEMS

PRUNE_COLLECTION = f"""WITH {PAGE_ITEMS},
whole_runs AS (
    SELECT run_id, any_value(page_account) FILTER (page = 1) AS account
    FROM pages_read GROUP BY run_id, closing_page HAVING count(*) = closing_page),
dated_pages AS (
    SELECT run_id, page, EXISTS (
        SELECT 1 FROM whole_runs w WHERE w.account = p.page_account AND w.run_id > p.run_id
    ) AS outdated
    FROM pages_read p),
departed AS (
    SELECT collection_instance_id FROM items JOIN dated_pages USING (run_id, page)
    GROUP BY ALL HAVING bool_and(outdated)),
owned AS (
    SELECT release_id FROM collection_items ANTI JOIN departed USING (collection_instance_id))
SELECT DISTINCT table_name, collection_instance_id, release_id, artist_id, role, anv, genre_name,
    style_name
FROM (
    SELECT 'collection_items' AS table_name, collection_instance_id
    FROM collection_items SEMI JOIN departed USING (collection_instance_id)
    UNION ALL BY NAME
    SELECT 'releases' AS table_name, * FROM releases ANTI JOIN owned USING (release_id)
    UNION ALL BY NAME
    SELECT 'release_artists' AS table_name, * FROM release_artists
    ANTI JOIN owned USING (release_id)
    UNION ALL BY NAME
    SELECT 'release_genres' AS table_name, * FROM release_genres ANTI JOIN owned USING (release_id)
    UNION ALL BY NAME
    SELECT 'release_styles' AS table_name, * FROM release_styles ANTI JOIN owned USING (release_id)
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, * FROM artists
    ANTI JOIN (FROM release_artists SEMI JOIN owned USING (release_id)) USING (artist_id)
    UNION ALL BY NAME
    SELECT 'genres' AS table_name, * FROM genres
    ANTI JOIN (FROM release_genres SEMI JOIN owned USING (release_id)) USING (genre_name)
    UNION ALL BY NAME
    SELECT 'styles' AS table_name, * FROM styles
    ANTI JOIN (FROM release_styles SEMI JOIN owned USING (release_id)) USING (style_name))"""
