"""DuckDB SQL equivalent of the ``refresh`` plan."""

from waxledger.plans.common_sql import FEED_ITEMS, VALID_ITEMS, NEW_ROWS


def _insert_count_sql(source_cte: str, target_table: str, key_col: str) -> str:
    return f"""(
        SELECT count(DISTINCT own.{key_col}) FROM {source_cte} own
        WHERE own.run_id = runs.run_id AND own.{key_col} NOT IN (SELECT {key_col} FROM {target_table})
          AND NOT EXISTS (
            SELECT 1 FROM {source_cte} earlier
            WHERE earlier.{key_col} = own.{key_col} AND earlier.run_id < own.run_id))"""


INCREMENTAL_REFRESH = f"""WITH {FEED_ITEMS}, {VALID_ITEMS}, {NEW_ROWS},
runs AS (
    SELECT run_id, count(*) AS items_read, count(reason) AS items_rejected,
        count(DISTINCT collection_instance_id) FILTER (reason IS NULL) AS item_ids
    FROM items GROUP BY run_id),
counted AS (
    SELECT *, {_insert_count_sql("loaded", "collection_items", "collection_instance_id")} AS items_inserted,
        {_insert_count_sql("loaded", "releases", "release_id")} AS releases_inserted,
        {_insert_count_sql("credit_rows", "artists", "artist_id")} AS artists_inserted
    FROM runs)
SELECT run_id, items_read, items_rejected, items_inserted,
    item_ids - items_inserted AS items_updated, releases_inserted, artists_inserted
FROM counted"""
