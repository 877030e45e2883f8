"""SQL expression builders and subqueries shared by the reference queries."""

from ledgerwash.purchases import STATUS_SYNONYMS

SPACE = r"\p{Z}\t-\r\x1C-\x1F\x85"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}ªº"

MARKETPLACE = """(
    SELECT * EXCLUDE (valor, quantidade, frete, total),
        if(isfinite(valor), valor, NULL) AS valor,
        if(isfinite(quantidade), quantidade, NULL) AS quantidade,
        if(isfinite(frete), frete, NULL) AS frete,
        if(isfinite(total), total, NULL) AS total
    FROM marketplace_lines
)"""

MESSAGES = "(SELECT DISTINCT *, coalesce(changed_at, received_at) AS event_time FROM purchase_feed)"

LATEST_MESSAGES = f"""(
    SELECT * FROM {MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY event_time DESC, message_id DESC) = 1
)"""


def trim(expr: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def trim_lower(expr: str) -> str:
    """Trim and convert to lowercase."""
    return f"lower({trim(expr)})"


def strip_special(expr: str) -> str:
    """Remove all characters except letters, numbers, underscores and whitespace."""
    return rf"regexp_replace({expr}, '[^\p{{L}}\p{{N}}_{SPACE}]', '', 'g')"


def title(expr: str) -> str:
    """Convert to title case and trim."""
    tokens = f"regexp_extract_all({expr}, '[{_CASED}]+|[^{_CASED}]*')"
    return trim(
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )


def known_status(expr: str) -> str:
    """Map a status to its canonical name, or null if it is not recognized."""
    cases = (
        f"WHEN '{synonym}' THEN '{name}'" for synonym, name in STATUS_SYNONYMS.items()
    )
    return f"CASE {trim(expr)} {' '.join(cases)} END"


def normalize_status(expr: str) -> str:
    """Map a status to its canonical name, falling back to the trimmed input."""
    return f"coalesce({known_status(expr)}, {trim(expr)})"


def round_to_cents(amount: str) -> str:
    """Round to cents using half-even rounding."""
    return f"(round_even(({amount}) * 100, 0) / 100)"


def parse_number(expr: str) -> str:
    """Parse a decimal number, returning null for invalid or non-finite values."""
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    parsed = f"try_cast(regexp_extract({trim(expr)}, '{pattern}') AS DOUBLE)"
    return f"[n FOR n IN [{parsed}] IF isfinite(n)][1]"


def strip_non_numeric(expr: str) -> str:
    """Remove all characters except digits, commas and dots."""
    return f"regexp_replace({expr}, '[^0-9,.]', '', 'g')"


def parse_money(expr: str) -> str:
    """Parse a price using the classic profile's rules and round it to cents."""
    return round_to_cents(parse_number(f"replace({strip_non_numeric(expr)}, ',', '.')"))


def parse_date(expr: str) -> str:
    """Parse a date in year-month-day format."""
    matched = rf"regexp_extract({trim(expr)}, '^\d{{4}}-\d\d?-\d\d?$')"
    return f"if({matched} LIKE '0000%', NULL, try_cast({matched} AS DATE))"


def parse_time(expr: str) -> str:
    """Parse an hour:minute:second time and format it as zero-padded HH:MM:SS."""
    matched = rf"regexp_extract({trim(expr)}, '^([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d$')"
    return f"strftime(try_strptime({matched}, '%H:%M:%S'), '%H:%M:%S')"


def format_postal_code(expr: str) -> str:
    """Format a postal code as NNNNN-NNN."""
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    padded = f"lpad({digits}, greatest(length({digits}), 8)::INT, '0')"
    return rf"regexp_replace({padded}, '^.{{5}}', '\0-')"


def standardized_line() -> str:
    """Build the select list that standardizes and casts the 17 raw columns."""
    return f"""id_da_compra, {parse_date("data")} AS data, {parse_time("hora")} AS hora,
        {title("cliente")} AS cliente, {title(strip_special("produto"))} AS produto,
        {title("marca")} AS marca, {parse_amounts()}, {title(normalize_status("status"))} AS status,
        {title("pagamento")} AS pagamento, {title("vendedor")} AS vendedor,
        {format_postal_code("cep")} AS cep, {title("cidade")} AS cidade, {trim("estado")} AS estado,
        {title("pais")} AS pais"""


def parse_amounts() -> str:
    """Build the select list that parses the four raw amount columns as numbers."""
    return f"""{parse_money("valor")} AS valor, {parse_number("quantidade")} AS quantidade,
        {parse_number("frete")} AS frete, {parse_number("total")} AS total"""


def modes(relation: str, keys: str, column: str, condition: str = "true") -> str:
    """Build a subquery for each key's mode, mode frequency, non-null count and distinct count."""
    return f"""(
        SELECT {keys}, {column} AS mode, count(*) AS votes,
            (sum(count(*)) OVER ballot)::BIGINT AS voters, count(*) OVER ballot AS candidates
        FROM {relation} WHERE {column} IS NOT NULL AND {condition}
        GROUP BY {keys}, {column}
        WINDOW ballot AS (PARTITION BY {keys})
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {column}) = 1
    )"""


def median(column: str) -> str:
    """Build a median aggregate that averages the two middle values."""
    return f"((quantile_disc({column}, 0.5) - quantile_disc(-{column}, 0.5)) / 2)"


def quantile(column: str, probability: float) -> str:
    """Build a quantile aggregate, linearly interpolated at sorted index probability * (n - 1)."""
    position = f"((count({column}) - 1) * {probability}::DOUBLE)"
    lower, upper = (
        f"list_sort(list({column}))[{round_func}({position})::BIGINT + 1]"
        for round_func in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} % 1))"


def price_statistics(relation: str, keys: str = "produto, marca") -> str:
    """Build a subquery for each key's price count, median, quartiles and IQR outlier bounds."""
    return f"""(
        SELECT {keys}, count(*) AS prices, {median("valor")} AS middle,
            {quantile("valor", 0.25)} AS q1, {quantile("valor", 0.75)} AS q3,
            q1 - 1.5 * (q3 - q1) - 1e-6 AS lowest, q3 + 1.5 * (q3 - q1) + 1e-6 AS highest
        FROM {relation} WHERE valor IS NOT NULL GROUP BY {keys}
    )"""
