"""SQL for data profiling and data quality checks."""

from ledgerwash.plans.sql import fragments as sql

_CELLS = """(
    FROM (SELECT * EXCLUDE id_da_compra FROM purchase_export)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE line_id))
)"""

COLUMN_PROFILE = f"""
SELECT column_name, count(*) - count(cell) AS null_values,
    count(*) FILTER ({sql.trim("cell")} = '') AS blank_values,
    count(*) FILTER ({sql.trim("cell")} NOT IN ('', cell)) AS padded_values,
    count(DISTINCT cell) AS distinct_values, count(DISTINCT {sql.trim_lower("cell")}) AS distinct_folded,
    max(length(cell))::INT AS max_length, mode AS top_value, votes AS top_lines
FROM {_CELLS} LEFT JOIN {sql.modes(_CELLS, "column_name", "cell")} USING (column_name)
GROUP BY ALL
"""

VALUE_DICTIONARY = f"""
SELECT column_name, cell AS spelling, count(*) AS lines, min(line_id) AS first_line_id,
    row_number() OVER (PARTITION BY column_name ORDER BY min(line_id)) AS ordinal
FROM {_CELLS}
WHERE cell IS NOT NULL
    AND column_name IN ('produto', 'marca', 'vendedor', 'cliente', 'pais', 'cidade', 'estado')
GROUP BY column_name, cell
"""

FORMAT_PATTERNS = rf"""
WITH shaped AS (
    SELECT *, regexp_replace({sql.trim("cell")}, '\d', '9', 'g') AS nines,
        CASE column_name WHEN 'data' THEN {sql.parse_date("cell")} IS NULL
            WHEN 'hora' THEN {sql.parse_time("cell")} IS NULL
            WHEN 'valor' THEN {sql.parse_money("cell")} IS NULL
            ELSE {sql.parse_number("cell")} IS NULL END AS lost
    FROM {_CELLS}
    WHERE cell IS NOT NULL
        AND column_name IN ('data', 'hora', 'valor', 'quantidade', 'frete', 'total')
)
SELECT column_name,
    regexp_replace(regexp_replace(nines, '\pL+', 'A', 'g'), '[{sql.SPACE}]+', ' ', 'g') AS pattern,
    count(*) AS lines, count(*) FILTER (lost) AS unreadable, arg_min(cell, line_id) AS example
FROM shaped GROUP BY ALL
"""

DROP_DUPLICATES = """
SELECT min(line_id) AS line_id, * EXCLUDE line_id, count(*) AS copies
FROM purchase_export GROUP BY ALL
"""

VALIDATE_TOTALS = f"""
SELECT *, {sql.round_to_cents("stated - expected")} AS difference,
    CASE WHEN expected IS NULL THEN 'unverifiable' WHEN stated IS NULL THEN 'missing'
        WHEN stated = expected THEN 'ok' ELSE 'wrong' END AS verdict
FROM (
    SELECT line_id, {sql.round_to_cents("total")} AS stated,
        {sql.round_to_cents("valor * quantidade + frete")} AS expected
    FROM (SELECT line_id, {sql.parse_amounts()} FROM purchase_export)
)
"""

QUALITY_SCORECARD = f"""
WITH typed AS (
    SELECT line_id, {sql.parse_amounts()}, coalesce({sql.trim_lower("vendedor")}, '') AS who,
        coalesce(left({sql.parse_date("data")}::VARCHAR, 7), 'unknown') AS period,
        {sql.known_status("status")} IS NULL AS unknown
    FROM purchase_export
), judged AS (
    SELECT who, period, valor IS NULL AS price, coalesce(quantidade < 0, true) AS quantity,
        coalesce(frete < 0, true) AS fee, unknown, verdict = 'wrong' AS wrong
    FROM typed JOIN ({VALIDATE_TOTALS}) USING (line_id)
)
SELECT ['seller_month', 'seller', 'month', 'all'][grouping(who, period) + 1] AS grain,
    coalesce(who, '*') AS seller, coalesce(period, '*') AS sale_month, count(*) AS lines,
    count(*) FILTER (price) AS bad_price, count(*) FILTER (quantity) AS bad_quantity,
    count(*) FILTER (fee) AS bad_fee, count(*) FILTER (unknown) AS unknown_status,
    count(*) FILTER (wrong) AS wrong_total,
    count(*) FILTER (NOT (price OR quantity OR fee OR unknown OR wrong)) / count(*) AS sound_share
FROM judged GROUP BY CUBE (who, period) HAVING count(*) > 0
"""

PURCHASE_CONFLICTS = f"""
WITH cells AS (
    SELECT id_da_compra, column_name, nullif({sql.trim_lower("cell")}, '') AS folded
    FROM (
        SELECT id_da_compra, cliente, vendedor, {sql.normalize_status("status")} AS status, pagamento,
            {sql.format_postal_code("cep")} AS cep, cidade, estado
        FROM purchase_export WHERE id_da_compra IS NOT NULL
    ) UNPIVOT (cell FOR column_name IN (* EXCLUDE id_da_compra))
)
SELECT id_da_compra, column_name, candidates AS distinct_values, mode AS majority,
    voters - votes AS dissenting_lines
FROM {sql.modes("cells", "id_da_compra, column_name", "folded")} WHERE candidates > 1
"""

POSTAL_RANGE_CHECK = f"""
WITH lines AS (
    SELECT line_id, {sql.format_postal_code("cep")} AS code,
        if(length(code) = 9, nullif(try_cast(replace(code, '-', '') AS INT), 0), NULL) AS number,
        nullif({sql.trim_lower("cidade")}, '') AS city, nullif({sql.trim_lower("estado")}, '') AS state
    FROM purchase_export
)
SELECT line_id, code AS cep, range_id, cidade AS listed_cidade, estado AS listed_estado,
    CASE WHEN number IS NULL THEN 'invalid' WHEN range_id IS NULL THEN 'unlisted'
        WHEN city <> nullif({sql.trim_lower("cidade")}, '') THEN 'other_city'
        WHEN state <> nullif({sql.trim_lower("estado")}, '') THEN 'other_state' ELSE 'ok' END AS verdict
FROM lines LEFT JOIN postal_ranges ON number BETWEEN cep_from AND cep_to
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY cep_to::BIGINT - cep_from, range_id) = 1
"""

DEPENDENCY_STRENGTH = """
WITH cells AS (
    FROM (
        SELECT entry_id, id_da_compra::VARCHAR AS id_da_compra,
            produto, marca, vendedor, cep, cidade, estado
        FROM marketplace_lines
    ) UNPIVOT (cell FOR column_name IN (* EXCLUDE entry_id))
), tallies AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.cell, count(*) AS votes
    FROM cells AS a JOIN cells AS b USING (entry_id)
    GROUP BY a.column_name, b.column_name, a.cell, b.cell
), ballots AS (
    SELECT determinant, dependent, sum(votes) AS members, sum(votes) - max(votes) AS outvoted
    FROM tallies GROUP BY determinant, dependent, cell
), compared AS (
    SELECT unnest(['id_da_compra', 'produto', 'marca', 'vendedor', 'cep', 'cidade', 'estado'])
)
SELECT determinant, dependent, coalesce(sum(members), 0)::BIGINT AS entries,
    count(members) AS group_count, count(*) FILTER (outvoted > 0) AS conflicting_groups,
    coalesce(sum(outvoted), 0)::BIGINT AS entries_to_change,
    1 - sum(outvoted) / sum(members) AS strength
FROM compared AS a(determinant) JOIN compared AS b(dependent) ON determinant <> dependent
LEFT JOIN ballots USING (determinant, dependent)
GROUP BY ALL
"""

DEPENDENCY_VIOLATIONS = """
WITH winners AS (
    SELECT produto, marca FROM marketplace_lines WHERE marca IS NOT NULL GROUP BY produto, marca
    QUALIFY rank() OVER (PARTITION BY produto ORDER BY count(*) DESC) = 1
)
SELECT entry_id, id_da_compra, produto, marca, array_to_string(accepted, '|') AS expected
FROM marketplace_lines
JOIN (SELECT produto, list_sort(list(marca)) AS accepted FROM winners GROUP BY ALL) USING (produto)
WHERE NOT list_contains(accepted, marca)
"""

VIOLATION_SAMPLE = f"""
SELECT *, count(*) OVER () AS total FROM ({DEPENDENCY_VIOLATIONS}) ORDER BY entry_id LIMIT 5
"""
