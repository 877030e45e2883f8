"""SQL for row-level standardisation."""

from ledgerwash.plans.sql import fragments as sql

TRIM_STRINGS = f"""
SELECT line_id, id_da_compra, {sql.trim("COLUMNS(* EXCLUDE (line_id, id_da_compra))")}
FROM purchase_export
"""

MAP_SYNONYMS = f"""
SELECT line_id, coalesce(known, status) AS status, known IS NOT NULL AS recognised
FROM (SELECT *, {sql.known_status("status")} AS known FROM purchase_export)
"""

_RULED = ("pagamento", "pais", "estado", "marca", "cidade")
_RULE_JOINS = (
    f"LEFT JOIN rules AS by_{c} ON by_{c}.field_name = '{c}' AND by_{c}.spelling = {sql.trim(c)}"
    for c in _RULED
)

MAP_SYNONYMS_FROM_TABLE = f"""
WITH rules AS (
    SELECT field_name, spelling, arg_max(preferred, rule_id) AS preferred
    FROM value_synonyms WHERE preferred IS NOT NULL GROUP BY ALL
)
SELECT line_id, {", ".join(f"coalesce(by_{c}.preferred, {c}) AS {c}" for c in _RULED)},
    {" + ".join(f"(by_{c}.preferred IS NOT NULL)::INT" for c in _RULED)} AS replaced
FROM purchase_export {" ".join(_RULE_JOINS)}
"""

STRIP_SPECIAL = (
    f"SELECT line_id, {sql.strip_special('produto')} AS produto FROM purchase_export"
)

TITLE_CASE = f"""
SELECT line_id, {sql.title("COLUMNS(* EXCLUDE line_id)")}
FROM (
    SELECT line_id, cliente, produto, status, cidade, pais, pagamento, vendedor, marca
    FROM purchase_export
)
"""

PARSE_MONEY = (
    f"SELECT line_id, {sql.parse_money('valor')} AS valor FROM purchase_export"
)

PARSE_MONEY_SIGNED = rf"""
SELECT line_id, if(regexp_matches(valor, '^\D*-'), -1, 1) * {sql.parse_money("plain")} + 0 AS valor
FROM (
    SELECT line_id, valor, {sql.strip_non_numeric("valor")} AS kept,
        replace(kept, if(regexp_matches(kept, ',\d*$'), '.', ','), '') AS plain
    FROM purchase_export
)
"""

COERCE_NUMERIC = f"""
SELECT * EXCLUDE valor FROM (SELECT line_id, {sql.parse_amounts()} FROM purchase_export)
"""

PARSE_DATE = f"SELECT line_id, {sql.parse_date('data')} AS data FROM purchase_export"

PARSE_TIME = f"SELECT line_id, {sql.parse_time('hora')} AS hora FROM purchase_export"

PARSE_DATE_TIME = f"SELECT * FROM ({PARSE_DATE}) JOIN ({PARSE_TIME}) USING (line_id)"

PARSE_MIXED_DATES = rf"""
WITH readings AS (
    SELECT line_id, {sql.trim("data")} AS written, [
        written,
        regexp_replace(regexp_extract(written, '^\d+/\d+/\d+$'), '/', '-', 'g'),
        array_to_string(list_reverse(split(regexp_extract(written, '^[\d/]+$'), '/')), '-'),
        array_to_string(list_reverse(split(regexp_extract(written, '^[\d.]+$'), '.')), '-'),
        regexp_replace(regexp_extract(written, '^[\d/]+$'), '^(\d+)/(\d+)/(\d+)$', '\3-\1-\2')
    ] AS in_iso_order
    FROM purchase_export
), days AS (
    SELECT line_id, [{sql.parse_date("reading")} FOR reading IN in_iso_order] AS found FROM readings
)
SELECT line_id, list_any_value(found) AS data,
    if(data IS NULL, NULL, list_position(found, data)) AS layout,
    list_unique(found) > 1 AS ambiguous
FROM days
"""

FORMAT_POSTAL_CODE = (
    f"SELECT line_id, {sql.format_postal_code('cep')} AS cep FROM purchase_export"
)

ENFORCE_SCHEMA = f"""
SELECT * REPLACE (
    {sql.parse_number("valor")} AS valor, {sql.parse_number("quantidade")} AS quantidade,
    {sql.parse_number("frete")} AS frete, {sql.parse_number("total")} AS total,
    coalesce({sql.trim("status")}, 'nan') AS status, coalesce({sql.trim("cep")}, 'nan') AS cep,
    coalesce({sql.trim("pagamento")}, 'nan') AS pagamento
)
FROM purchase_export
"""

STANDARDIZE_LINES = f"""
SELECT typed.*, concat_ws(',',
    if(raw.data IS NOT NULL AND typed.data IS NULL, 'data', NULL),
    if(raw.hora IS NOT NULL AND typed.hora IS NULL, 'hora', NULL),
    if(raw.valor IS NOT NULL AND typed.valor IS NULL, 'valor', NULL),
    if(raw.quantidade IS NOT NULL AND typed.quantidade IS NULL, 'quantidade', NULL),
    if(raw.frete IS NOT NULL AND typed.frete IS NULL, 'frete', NULL),
    if(raw.total IS NOT NULL AND typed.total IS NULL, 'total', NULL)
) AS unreadable
FROM (SELECT line_id, {sql.standardized_line()} FROM purchase_export) AS typed
JOIN purchase_export AS raw USING (line_id)
"""

DISCOVER_SYNONYMS = f"""
WITH cells AS (
    SELECT id_da_compra, field_name, {sql.trim("raw")} AS spelling
    FROM purchase_export UNPIVOT (raw FOR field_name IN (status, pagamento, cidade, estado, pais))
    WHERE id_da_compra IS NOT NULL AND spelling <> ''
    QUALIFY count(*) OVER (PARTITION BY field_name, id_da_compra) >= 2
), held AS (
    SELECT *, count(*) OVER (PARTITION BY field_name, spelling) AS purchases
    FROM (SELECT DISTINCT * FROM cells)
), met AS (
    SELECT field_name, own.spelling, other.spelling AS preferred, own.purchases,
        count(*) AS together, other.purchases AS reach
    FROM held AS own JOIN held AS other USING (field_name, id_da_compra)
    WHERE other.purchases > own.purchases GROUP BY ALL
), rules AS (
    SELECT field_name, spelling, arg_max(preferred, rule_id) AS ruled
    FROM value_synonyms WHERE preferred IS NOT NULL GROUP BY ALL
)
SELECT field_name, spelling, preferred, purchases, together,
    if(ruled IS NULL, 'new', if(ruled = preferred, 'known', 'conflict')) AS verdict
FROM met LEFT JOIN rules USING (field_name, spelling)
WHERE together >= 3 AND 2 * together > purchases
QUALIFY row_number() OVER (
    PARTITION BY field_name, spelling ORDER BY together DESC, reach DESC, preferred) = 1
"""
