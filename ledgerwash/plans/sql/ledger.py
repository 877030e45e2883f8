"""Reference SQL for merging the change feed into the purchase export."""

from ledgerwash.plans.sql.fragments import LATEST_MESSAGES

MERGE_CORRECTIONS = f"""
SELECT * FROM purchase_export ANTI JOIN purchase_feed USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, event_time, is_deleted)
FROM {LATEST_MESSAGES} WHERE NOT is_deleted
"""
