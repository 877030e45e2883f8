"""SQL for imputing missing values and repairing inconsistent data."""

from ledgerwash.plans.sql.fragments import MARKETPLACE, round_to_cents, median, modes

DROP_NULL_ROWS = f"""
SELECT entry_id, id_da_compra, data, produto, marca, valor, quantidade, frete, total,
    status, pagamento, vendedor, cep, cidade, estado
FROM {MARKETPLACE}
WHERE COLUMNS(['vendedor', 'valor', 'quantidade', 'total']) IS NOT NULL
"""

FILL_DEFAULTS = f"""
SELECT entry_id, coalesce(frete, 0) AS frete, coalesce(status, 'Desconhecido') AS status,
    coalesce(cep, '00000-000') AS cep, coalesce(pagamento, 'Não Especificado') AS pagamento
FROM {MARKETPLACE}
"""

HANDLE_MISSING = f"""
SELECT entry_id, valor, quantidade, filled.frete, total, filled.status, filled.cep, filled.pagamento
FROM {MARKETPLACE} JOIN ({FILL_DEFAULTS}) AS filled USING (entry_id)
WHERE valor IS NOT NULL AND quantidade IS NOT NULL AND total IS NOT NULL
"""

CLAMP_MIN = f"""
SELECT entry_id, if(valor < 0, 0, valor) AS valor, if(quantidade < 0, 0, quantidade) AS quantidade,
    if(frete < 0, 0, frete) AS frete
FROM {MARKETPLACE}
"""

ROUND_MONEY = f"""
SELECT entry_id, {round_to_cents("valor")} AS valor, {round_to_cents("frete")} AS frete, {round_to_cents("total")} AS total
FROM {MARKETPLACE}
"""

RECOMPUTE_TOTAL = f"""
SELECT entry_id, {round_to_cents("frete")} AS frete, {round_to_cents("valor * quantidade + frete")} AS total
FROM {MARKETPLACE}
"""

GROUP_MODE = f"""
SELECT cidade, mode AS frete, coalesce(votes, 0) AS votes, coalesce(voters, 0) AS known_fees
FROM (SELECT DISTINCT cidade FROM marketplace_lines WHERE cidade IS NOT NULL)
LEFT JOIN {modes(MARKETPLACE, "cidade", "frete")} USING (cidade)
"""

LOOKUP_FILL = f"""
SELECT entry_id, coalesce(frete, mode) AS frete, frete IS NULL AND mode IS NOT NULL AS filled
FROM {MARKETPLACE} LEFT JOIN {modes(MARKETPLACE, "cidade", "frete")} USING (cidade)
"""

FEE_FILL_CASCADE = f"""
WITH lines AS {MARKETPLACE},
by_code AS (FROM {modes("lines", "cep", "frete", "cep <> ''")} WHERE voters >= 3),
by_city AS (FROM {modes("lines", "cidade", "frete", "cidade <> ''")} WHERE voters >= 3),
by_state AS (FROM {modes("lines", "estado", "frete", "estado <> ''")} WHERE voters >= 3)
SELECT entry_id,
    coalesce(frete, by_code.mode, by_city.mode, by_state.mode,
        (SELECT (favg(frete) + {median("frete")}) / 2 FROM lines)) AS frete,
    CASE WHEN frete IS NOT NULL THEN 'given' WHEN by_code.mode IS NOT NULL THEN 'cep'
        WHEN by_city.mode IS NOT NULL THEN 'cidade' WHEN by_state.mode IS NOT NULL THEN 'estado'
        ELSE 'overall' END AS source
FROM lines
LEFT JOIN by_code USING (cep) LEFT JOIN by_city USING (cidade) LEFT JOIN by_state USING (estado)
"""

IMPUTE_MEAN_MEDIAN = f"""
WITH lines AS {MARKETPLACE}
SELECT entry_id,
    coalesce(valor, (SELECT (favg(valor) + {median("valor")}) / 2 FROM lines)) AS valor,
    coalesce(frete, (SELECT (favg(frete) + {median("frete")}) / 2 FROM lines)) AS frete
FROM lines
"""

OVERWRITE_WITH_MODE = f"""
SELECT entry_id, id_da_compra, mode AS vendedor
FROM marketplace_lines
LEFT JOIN {modes("marketplace_lines", "id_da_compra", "vendedor")} USING (id_da_compra)
"""

REPAIR_DEPENDENCY = f"""
SELECT entry_id, produto, if(marca <> mode, mode, marca) AS marca,
    coalesce(marca <> mode, false) AS changed
FROM marketplace_lines LEFT JOIN {modes("marketplace_lines", "produto", "marca")} USING (produto)
"""

REPAIR_ADDRESS_CHAIN = f"""
WITH cities AS (
    SELECT entry_id, cep, estado, cidade AS old_city,
        if(cidade <> '', coalesce(mode, cidade), cidade) AS city
    FROM marketplace_lines
    LEFT JOIN {modes("marketplace_lines", "cep", "cidade", "'' NOT IN (cep, cidade)")} USING (cep)
), states AS (
    SELECT *, if(estado <> '', coalesce(mode, estado), estado) AS state
    FROM cities
    LEFT JOIN {modes("cities", "city", "estado", "'' NOT IN (city, estado)")} USING (city)
)
SELECT entry_id, cep, city AS cidade, state AS estado,
    (city IS DISTINCT FROM old_city)::INT + (state IS DISTINCT FROM estado)::INT AS changed
FROM states
"""


def _leave_one_out_median(column: str, keys: str, mean_weight: float) -> str:
    """Build SQL pairing each value with a blend of its group's leave-one-out median and mean."""
    return f"""
    WITH ranked AS (
        SELECT [{keys}] AS grp, {column} AS value, count(*) OVER whole - 1 AS others,
            fsum({column}) OVER whole - {column} AS rest,
            row_number() OVER (whole ORDER BY {column}) - 1 AS place
        FROM lines WHERE {column} IS NOT NULL WINDOW whole AS (PARTITION BY [{keys}])
    ), own AS (SELECT *, (others - 1) // 2 AS low, others // 2 AS high FROM ranked)
    SELECT own.value, CASE WHEN list_count(own.grp) = len(own.grp) THEN
        {1 - mean_weight} * (a.value + b.value) / 2 + {mean_weight} * own.rest / own.others
    END AS guess
    FROM own
    LEFT JOIN ranked AS a ON a.grp = own.grp AND a.place = low + (low >= own.place)::INT
    LEFT JOIN ranked AS b ON b.grp = own.grp AND b.place = high + (high >= own.place)::INT"""


def _leave_one_out_mode(column: str, key: str) -> str:
    """Build SQL pairing each value with the mode of the other rows in its group."""
    return f"""
    SELECT any_value({column}) AS value,
        first(candidate ORDER BY votes - (candidate = {column})::INT DESC, candidate)
            FILTER (votes > 1 OR candidate <> {column}) AS guess
    FROM lines LEFT JOIN (
        SELECT {key}, {column} AS candidate, count(*) AS votes
        FROM lines WHERE {column} IS NOT NULL GROUP BY ALL
    ) USING ({key})
    WHERE {column} IS NOT NULL GROUP BY entry_id"""


def _evaluate_imputation(column: str, rule: str, predictions_sql: str) -> str:
    error_sql = "abs(value - guess)" if column in ("valor", "frete") else "NULL::DOUBLE"
    return f"""
    SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS known, count(guess) AS guessed,
        count(*) FILTER (value = guess OR {error_sql} <= 0.000001) AS hits,
        favg({error_sql}) AS mean_error, median({error_sql}) AS median_error
    FROM ({predictions_sql})"""


IMPUTATION_BACKTEST = f"WITH lines AS {MARKETPLACE}" + " UNION ALL ".join(
    [
        _evaluate_imputation(
            "valor",
            "impute_group_median",
            _leave_one_out_median("valor", "produto, marca", 0),
        ),
        _evaluate_imputation(
            "valor", "impute_mean_median", _leave_one_out_median("valor", "'all'", 0.5)
        ),
        _evaluate_imputation(
            "frete", "impute_mean_median", _leave_one_out_median("frete", "'all'", 0.5)
        ),
        _evaluate_imputation(
            "frete", "lookup_fill", _leave_one_out_mode("frete", "cidade")
        ),
        _evaluate_imputation(
            "vendedor",
            "overwrite_with_mode",
            _leave_one_out_mode("vendedor", "id_da_compra"),
        ),
        _evaluate_imputation(
            "marca", "repair_dependency", _leave_one_out_mode("marca", "produto")
        ),
    ]
)
