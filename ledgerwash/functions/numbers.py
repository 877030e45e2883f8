"""Number and money helpers. Amounts are doubles; unparseable or non-finite values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    nullif,
    overlay,
    regexp_replace,
    repeat,
    replace,
    rint,
    substring_index,
    when,
)

from ledgerwash.functions.text import whole_match

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Matches a dot when the last separator is a comma, or a comma when the last one is a dot.
_THOUSANDS_SEPARATOR = r"\.(?=.*,\d*\z)|,(?=.*\.\d*\z)"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits."""
    return whole_match(text, _INTEGER).try_cast("bigint")


def to_number(text: Column) -> Column:
    """Parse a decimal number such as "-2", ".5" or "1e3".

    A plain cast would also accept "2f", "0x1p3" and "NaN".
    """
    return _null_if_infinite(whole_match(text, _DECIMAL).cast("double"))


def round_money(amount: Column) -> Column:
    """Round to cents in binary floating point, half to even: 1.015 becomes 1.01.

    ``round`` and ``bround`` convert to decimal first and would return 1.02.
    """
    return rint(amount * 100) / 100


def parse_money(text: Column) -> Column:
    """Parse a price using only its digits, commas and dots: "R$ 12,50" becomes 12.5.

    This is the classic profile's rule. It drops minus signs and doesn't support thousands
    separators.
    """
    return _parse_amount(_strip_non_numeric(text))


def parse_money_signed(text: Column) -> Column:
    """Parse a price with a sign and thousands separators: "R$ -1.234,56" becomes -1234.56.

    If both commas and dots are present, whichever comes last is the decimal separator.
    """
    sign = when(text.rlike(r"\A[^0-9-]*+-"), -1.0).otherwise(1.0)
    amount = _parse_amount(
        regexp_replace(_strip_non_numeric(text), _THOUSANDS_SEPARATOR, "")
    )
    # Adding zero turns -0.0 into 0.0.
    return sign * amount + 0.0


def line_total(price: Column, quantity: Column, fee: Column) -> Column:
    """Compute price * quantity + fee, rounded to cents. Return null if any input is null."""
    return finite(round_money(price * quantity + fee))


def clamp_min(number: Column, lowest: float = 0.0) -> Column:
    """Clamp values to a minimum of ``lowest``. Unlike ``greatest``, this preserves nulls."""
    return when(number < lowest, lowest).otherwise(number)


def plain_decimal(number: Column) -> Column:
    """Format a float at full precision without scientific notation: 1.5e7 becomes "15000000.0"."""
    text = number.cast("string")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    padded = concat(
        repeat(lit("0"), 1 - point_pos),
        digits,
        repeat(lit("0"), point_pos + 1 - length(digits)),
    )
    unsigned = overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, 0)
    signed = concat(when(number < 0, "-").otherwise(""), unsigned)
    # Java uses scientific notation for non-zero magnitudes outside [1e-3, 1e7).
    has_exponent = (F.abs(finite(number)) >= 1e7) | (
        (F.abs(number) < 1e-3) & (number != 0)
    )
    return when(has_exponent, signed).otherwise(text)


def _strip_non_numeric(text: Column) -> Column:
    return regexp_replace(text, "[^0-9,.]+", "")


def _parse_amount(numeric_text: Column) -> Column:
    decimal = whole_match(replace(numeric_text, lit(","), lit(".")), _DECIMAL)
    return _null_if_infinite(round_money(decimal.cast("double")))


def _null_if_infinite(parsed: Column) -> Column:
    """Like ``finite`` for values that can't be NaN, but evaluates the expensive parse only once."""
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))
