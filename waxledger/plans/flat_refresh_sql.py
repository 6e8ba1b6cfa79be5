"""DuckDB reference query for ``flat_refresh``."""

from waxledger.plans.common_sql import MERGED_FEED
from waxledger.plans.overview_sql import COLLECTION_VIEW
from waxledger.schema import STORED_TABLES

_MERGED_TABLE_ALIASES = ", ".join(
    f"{table.name} AS (FROM merged_{table.name})" for table in STORED_TABLES
)

REFRESH_FLAT_COLLECTION = f"""{MERGED_FEED},
flat_before AS ({COLLECTION_VIEW}),
flat_after AS (WITH {_MERGED_TABLE_ALIASES} FROM ({COLLECTION_VIEW}))
SELECT collection_instance_id,
    IF(collection_instance_id IN (SELECT #1 FROM flat_before), 'changed', 'added')
        AS change_type,
    * EXCLUDE (collection_instance_id)
FROM (FROM flat_after EXCEPT FROM flat_before)"""
