"""DuckDB reference queries for ``history``."""

from waxledger.plans.common_sql import FEED_ITEMS, VALID_ITEMS

_TRACKED_COLUMNS = ("folder_id", "release_id", "date_added", "rating", "notes")

_RUN_ITEMS = """run_items AS (
    SELECT DISTINCT ON (account, run_id, collection_instance_id) * FROM items
    WHERE collection_instance_id IS NOT NULL ORDER BY page DESC, pos DESC)"""

COLLECTION_SNAPSHOT = f"""WITH {FEED_ITEMS}, {_RUN_ITEMS},
chosen AS (
    SELECT DISTINCT ON (account) account, run_id FROM item_feed GROUP BY account, run_id
    HAVING max(fetched_at) < TIMESTAMP '2025-06-20 00:00:00' ORDER BY run_id DESC)
SELECT account, collection_instance_id, run_id, release_id, folder_id, date_added, rating
FROM run_items SEMI JOIN chosen USING (account, run_id)"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN e.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in _TRACKED_COLUMNS
)

RUN_CHANGES = f"""WITH {FEED_ITEMS}, {_RUN_ITEMS},
steps AS (
    SELECT account, run_id AS later,
        lag(run_id) OVER (PARTITION BY account ORDER BY run_id) AS earlier
    FROM (SELECT DISTINCT account, run_id FROM item_feed) QUALIFY earlier IS NOT NULL),
sides AS (
    SELECT i.*, later FROM run_items i JOIN steps s
    ON i.account = s.account AND i.run_id IN (earlier, later)),
compared AS (
    SELECT account, later, collection_instance_id, concat_ws(',', {_CHANGED_COLUMNS}) AS differing,
        CASE WHEN e.run_id IS NULL THEN 'added' WHEN l.run_id IS NULL THEN 'removed'
             WHEN differing <> '' THEN 'changed' END AS change_type
    FROM (FROM sides WHERE run_id < later) e
    FULL JOIN (FROM sides WHERE run_id = later) l USING (account, later, collection_instance_id))
SELECT account, later AS run_id, collection_instance_id, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_fields
FROM compared WHERE change_type IS NOT NULL"""

REMOVED_ITEMS = """WITH current_ids AS (
    SELECT id FROM item_feed QUALIFY run_id = max(run_id) OVER (PARTITION BY account)),
gone AS (
    SELECT DISTINCT ON (id) id, account, run_id, fetched_at
    FROM item_feed ANTI JOIN current_ids USING (id) ORDER BY run_id DESC, page DESC, pos DESC)
SELECT collection_instance_id, release_id, folder_id, account, run_id AS last_run_id,
    fetched_at AS last_seen_at
FROM collection_items JOIN gone ON id = collection_instance_id"""

ITEM_HISTORY = f"""WITH {FEED_ITEMS}, {VALID_ITEMS},
starts AS (
    SELECT * FROM (SELECT *, to_json(struct_pack({", ".join(_TRACKED_COLUMNS)})) AS state FROM loaded)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY collection_instance_id ORDER BY run_id, page, pos))
SELECT collection_instance_id, (row_number() OVER own)::INT AS version, {", ".join(_TRACKED_COLUMNS)},
    fetched_at AS valid_from, lead(fetched_at) OVER own AS valid_to
FROM starts WINDOW own AS (PARTITION BY collection_instance_id ORDER BY run_id, page, pos)"""
