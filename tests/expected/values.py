"""Scalar transforms, aggregates and row helpers shared by the reference implementations."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from functools import cache, wraps

LINE_COLUMNS = (
    "id_da_compra data hora cliente produto marca valor quantidade frete total status pagamento "
    "vendedor cep cidade estado pais"
).split()
AMOUNT_COLUMNS = ["valor", "quantidade", "frete", "total"]
TITLE_CASE_COLUMNS = [
    "cliente",
    "produto",
    "status",
    "cidade",
    "pais",
    "pagamento",
    "vendedor",
    "marca",
]

STATUS_SYNONYMS = {
    spelling: spellings[0]
    for spellings in (
        ["Pagamento Confirmado", "Pgto Confirmado", "PC", "Pago"],
        ["Entregue", "Entg", "Entregue com Sucesso"],
        ["Em Separação", "Sep", "Separando"],
        ["Aguardando Pagamento", "Aguardando Pgto", "aguardando pagamento", "AP"],
        ["Em Transporte", "Transp", "Transportando"],
    )
    for spelling in spellings
}


def null_safe(rule):
    @wraps(rule)
    def wrapper(*values):
        return None if None in values else rule(*values)

    return wrapper


trim = null_safe(str.strip)


@null_safe
def fold(text):
    return text.strip().lower()


@null_safe
def title(text):
    return text.title().strip()


@null_safe
def strip_special(text):
    return "".join(
        c for c in text if unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace()
    )


def product_name(text):
    return strip_special(trim(text))


def status(text):
    return STATUS_SYNONYMS.get(trim(text), text)


@null_safe
def finite(number):
    return number if math.isfinite(number) else None


@null_safe
def cents(amount):
    return round(amount * 100, 0) / 100


@null_safe
def number(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return finite(float(text.strip())) if is_decimal else None


@null_safe
def integer(text):
    if (
        re.fullmatch(r"[+-]?[0-9]+", text.strip())
        and -(2**63) <= int(text.strip()) < 2**63
    ):
        return int(text.strip())
    return None


@null_safe
def money(text):
    return finite(cents(number(re.sub("[^0-9,.]", "", text).replace(",", "."))))


@null_safe
def signed_money(text):
    cleaned = re.sub("[^0-9,.]", "", text)
    if "," in cleaned and "." in cleaned:
        cleaned = cleaned.replace(
            "." if cleaned.rfind(",") > cleaned.rfind(".") else ",", ""
        )
    amount = money(cleaned)
    return -amount if amount and "-" in re.split("[0-9]", text)[0] else amount


@null_safe
def total(price, quantity, fee):
    return finite(cents(price * quantity + fee))


def day(text, order="ymd", separator="-"):
    parts = (trim(text) or "").split(separator)
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    fields = dict(zip(order, parts))
    if len(fields["y"]) != 4 or len(fields["m"]) > 2 or len(fields["d"]) > 2:
        return None
    try:
        return date(int(fields["y"]), int(fields["m"]), int(fields["d"]))
    except ValueError:
        return None


def month(value):
    return value.isoformat()[:7] if value else "unknown"


@null_safe
def time_of_day(text):
    match = re.fullmatch("([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text.strip())
    if match and int(match[1]) < 24 and int(match[2]) < 60 and int(match[3]) < 60:
        return ":".join(part.zfill(2) for part in match.groups())
    return None


@null_safe
def digits(text):
    return re.sub("[^0-9]", "", text)


@null_safe
def postal_code(text):
    padded = digits(text).rjust(8, "0")
    return f"{padded[:5]}-{padded[5:]}"


@cache
def score(left, right):
    """Return a 0-100 similarity score using the standard longest common subsequence table."""
    if left >= right:
        return 100 if left == right else score(right, left)
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_char == right_char
                else max(prev_row[i + 1], row[i])
            )
    return round(200 * row[-1] / (len(left) + len(right)))


def drop_nulls(values):
    return [value for value in values if value is not None]


def top(counts):
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def mode(values):
    return top(Counter(drop_nulls(values)))


def median(values):
    ordered = sorted(drop_nulls(values))
    if not ordered:
        return None
    return (ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2


def midpoint(values):
    non_null = drop_nulls(values)
    return (
        (math.fsum(non_null) / len(non_null) + median(non_null)) / 2
        if non_null
        else None
    )


def quartiles(values):
    ordered = sorted(values)

    def interpolate(position):
        lower = ordered[math.floor(position)]
        upper = ordered[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return interpolate(0.25 * (len(ordered) - 1)), interpolate(
        0.75 * (len(ordered) - 1)
    )


def is_outlier(value, q1, q3):
    return not q1 - 1.5 * (q3 - q1) - 1e-6 <= value <= q3 + 1.5 * (q3 - q1) + 1e-6


def otherwise(value, fallback):
    return fallback if value is None else value


def column(rows, name):
    return [row[name] for row in rows]


def content(row, names=LINE_COLUMNS):
    return tuple(row[name] for name in names)


def groups(rows, *keys):
    """Group rows by key, excluding null keys. A single key is not wrapped in a tuple."""
    rows_by_key = defaultdict(list)
    for row in rows:
        key = content(row, keys)
        if None not in key:
            rows_by_key[key if len(keys) > 1 else key[0]].append(row)
    return dict(rows_by_key)


def rewritten(rows, **rules):
    """Return copies of the rows with a transform applied to each named column."""
    return [
        row | {c: rule(row[c]) for c, rule in rules.items() if c in row} for row in rows
    ]


def trim_rows(rows):
    return [
        {c: v.strip() if isinstance(v, str) else v for c, v in row.items()}
        for row in rows
    ]
