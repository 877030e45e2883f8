"""DuckDB reference queries that compute each streaming job's final result over the full feed.

Each constant is named after its job. Tests compare the job's output with the query result; the
library never runs this SQL.
"""

from ledgerwash.plans.sql import fragments as sql

STREAM_STANDARDIZE = f"""
SELECT *, CASE WHEN id_da_compra IS NULL THEN 'id_da_compra' WHEN produto IS NULL THEN 'produto'
    WHEN marca IS NULL THEN 'marca' WHEN quantidade IS NULL THEN 'quantidade' END AS problem
FROM (
    SELECT message_id, line_id, {sql.standardized_line()} FROM {sql.MESSAGES} WHERE NOT is_deleted
)
"""

_PRICED = f"""
{sql.trim_lower("produto")} AS produto, {sql.trim_lower("marca")} AS marca, {sql.parse_money("valor")} AS valor
"""

STREAM_PRICE_SCREEN = f"""
WITH history AS (SELECT {_PRICED} FROM purchase_export)
SELECT message_id, coalesce(valor, middle) AS valor,
    CASE WHEN middle IS NULL THEN 'no_history' WHEN valor IS NULL THEN 'imputed'
        WHEN valor BETWEEN lowest AND highest THEN 'ok' ELSE 'outlier' END AS verdict
FROM (SELECT message_id, {_PRICED} FROM {sql.MESSAGES} WHERE NOT is_deleted)
LEFT JOIN {sql.price_statistics("history")} USING (produto, marca)
"""

_TRIMMED = f"id_da_compra, {sql.trim('COLUMNS(* EXCLUDE (line_id, id_da_compra))')}"

STREAM_DROP_DUPLICATES = f"""
SELECT {_TRIMMED} FROM (
    SELECT * EXCLUDE (message_id, changed_at, received_at, is_deleted)
    FROM purchase_feed WHERE NOT is_deleted
)
EXCEPT SELECT {_TRIMMED} FROM purchase_export
"""

STREAM_UPSERT_LINES = f"""
SELECT * REPLACE ({sql.round_to_cents("valor * quantidade + frete")} AS total)
FROM (
    SELECT line_id, message_id, id_da_compra, {sql.normalize_status("status")} AS status, {sql.parse_amounts()}
    FROM {sql.LATEST_MESSAGES} WHERE NOT is_deleted
)
"""

STREAM_SELLER_MODE = f"""
WITH live AS (
    SELECT id_da_compra, {sql.title("vendedor")} AS seller
    FROM {sql.LATEST_MESSAGES} WHERE NOT is_deleted AND id_da_compra IS NOT NULL
)
SELECT id_da_compra, mode AS vendedor, coalesce(votes, 0) AS votes, count(*) AS lines
FROM live LEFT JOIN {sql.modes("live", "id_da_compra", "seller")} USING (id_da_compra)
GROUP BY ALL
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*) AS messages,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (is_deleted) AS deletions,
    count(*) FILTER (NOT is_deleted AND {sql.parse_money("valor")} IS NULL) AS bad_price,
    count(*) FILTER (NOT is_deleted AND {sql.parse_number("frete")} IS NULL) AS bad_fee,
    count(*) FILTER (NOT is_deleted AND coalesce({sql.trim("vendedor")}, '') = '') AS no_seller
FROM {sql.MESSAGES} GROUP BY ALL
"""

STREAM_STATUS_TRANSITIONS = f"""
WITH versions AS (
    SELECT *, {sql.title(sql.normalize_status("status"))} AS new_status
    FROM {sql.MESSAGES} WHERE NOT is_deleted
), neighbours AS (
    SELECT line_id, new_status,
        lag(new_status) OVER (PARTITION BY line_id ORDER BY event_time, message_id) AS old_status
    FROM versions WHERE new_status <> ''
)
SELECT old_status, new_status, count(*) AS transitions, count(DISTINCT line_id) AS lines
FROM neighbours WHERE old_status <> new_status GROUP BY ALL
"""
