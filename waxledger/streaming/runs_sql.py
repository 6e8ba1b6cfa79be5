"""DuckDB SQL equivalent of the final result of the streaming job in ``runs``."""

from waxledger.plans.common_sql import PAGES

STREAM_RUN_COMPLETION = f"""WITH {PAGES}
SELECT run_id, closing_page, sum(item_count)::BIGINT AS item_count, max(fetched_at) AS completed_at
FROM pages_read GROUP BY run_id, closing_page HAVING count(*) = closing_page"""
