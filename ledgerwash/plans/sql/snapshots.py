"""SQL for diffing the two export snapshots."""

from ledgerwash.plans.sql.ledger import MERGE_CORRECTIONS

ROW_COUNTS = """
SELECT (SELECT count(*) FROM purchase_export) AS rows_before,
    (SELECT count(*) FROM purchase_reexport) AS rows_after
"""

KEY_DIFF = """
SELECT id_da_compra, change, count(*) AS lines
FROM (
    SELECT id_da_compra, 'removed' AS change
    FROM purchase_export ANTI JOIN purchase_reexport USING (id_da_compra)
    UNION ALL
    SELECT id_da_compra, 'added'
    FROM purchase_reexport ANTI JOIN purchase_export USING (id_da_compra)
)
WHERE id_da_compra IS NOT NULL
GROUP BY ALL
"""

REMOVED_KEY_SAMPLE = f"""
SELECT id_da_compra, greatest(count(*) OVER () - 10, 0) AS remaining
FROM ({KEY_DIFF}) WHERE change = 'removed'
ORDER BY id_da_compra LIMIT 10
"""

_CELLS = """
old_cells AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE line_id)::VARCHAR FROM purchase_export)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (* EXCLUDE line_id))
), new_cells AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE line_id)::VARCHAR FROM purchase_reexport)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (* EXCLUDE line_id))
)"""

NULL_DELTA = f"""
WITH {_CELLS}
SELECT *, nulls_before - nulls_after AS nulls_removed,
    (row_number() OVER (ORDER BY nulls_after - nulls_before, column_name))::INT AS ordinal
FROM (SELECT column_name, count(*) - count(old_value) AS nulls_before FROM old_cells GROUP BY ALL)
JOIN (SELECT column_name, count(*) - count(new_value) AS nulls_after FROM new_cells GROUP BY ALL)
    USING (column_name)
WHERE nulls_before <> nulls_after
"""

VALUE_TRANSITIONS = """
SELECT earlier.status AS old_status, later.status AS new_status, count(*) AS n
FROM purchase_export AS earlier JOIN purchase_reexport AS later USING (id_da_compra)
WHERE earlier.status <> later.status
GROUP BY ALL
"""

SNAPSHOT_CELL_DIFF = f"""
WITH {_CELLS}
SELECT line_id, column_name,
    if(old_value IS NULL, 'filled', if(new_value IS NULL, 'erased', 'edited')) AS change,
    old_value, new_value
FROM old_cells JOIN new_cells USING (line_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT line_id, '*', 'removed', NULL, NULL
FROM purchase_export ANTI JOIN purchase_reexport USING (line_id)
UNION ALL
SELECT line_id, '*', 'added', NULL, NULL
FROM purchase_reexport ANTI JOIN purchase_export USING (line_id)
"""

CHANGE_REPORT = f"""
WITH keys AS ({KEY_DIFF}), winners AS (
    SELECT produto, marca FROM purchase_reexport WHERE marca IS NOT NULL GROUP BY produto, marca
    QUALIFY rank() OVER (PARTITION BY produto ORDER BY count(*) DESC) = 1
), violations AS (
    SELECT line_id, produto AS item, marca AS detail, list_min(accepted) AS expected, id_da_compra
    FROM purchase_reexport
    JOIN (SELECT produto, list(marca) AS accepted FROM winners GROUP BY ALL) USING (produto)
    WHERE NOT list_contains(accepted, marca)
)
(SELECT 'brand_sample' AS section, * EXCLUDE line_id FROM violations ORDER BY line_id LIMIT 5)
UNION ALL BY NAME
SELECT 'brands' AS section, 'violations' AS item, count(*) AS n FROM violations
UNION ALL BY NAME
SELECT 'rows' AS section, unnest(['before', 'after']) AS item,
    unnest([rows_before, rows_after]) AS n
FROM ({ROW_COUNTS})
UNION ALL BY NAME
SELECT 'keys' AS section, item, count(change) AS n
FROM (VALUES ('added'), ('removed')) AS kinds(item) LEFT JOIN keys ON item = change GROUP BY item
UNION ALL BY NAME
SELECT 'removed_sample' AS section, id_da_compra FROM ({REMOVED_KEY_SAMPLE})
UNION ALL BY NAME
SELECT 'nulls' AS section, column_name AS item, nulls_removed AS n FROM ({NULL_DELTA})
UNION ALL BY NAME
SELECT 'status' AS section, old_status AS item, new_status AS detail, n FROM ({VALUE_TRANSITIONS})
"""

SNAPSHOT_HISTORY = f"""
WITH corrected AS (SELECT * EXCLUDE message_id FROM ({MERGE_CORRECTIONS}))
SELECT 'corrected' AS snapshot, * FROM ({CHANGE_REPORT.replace("purchase_reexport", "corrected")})
UNION ALL
SELECT 'reexport', * FROM ({CHANGE_REPORT.replace("purchase_export", "corrected")})
"""
