"""Brazilian postal codes: eight digits, formatted as NNNNN-NNN."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, length, lit, lpad, nullifzero, overlay, when

from ledgerwash.functions.text import extract_digits

CODE_DIGITS = 8
HIGHEST_CODE = 10**CODE_DIGITS - 1


def format_postal_code(text: Column) -> Column:
    """Extract the digits, left-pad with zeros and insert a hyphen after the fifth digit.

    Codes that are too long are not truncated, and text without digits becomes "00000-000".
    """
    code = extract_digits(text)
    padded = lpad(code, greatest(length(code), lit(CODE_DIGITS)), "0")
    return overlay(padded, lit("-"), pos=6, len=0)


def postal_number(text: Column) -> Column:
    """Return the postal code as an integer, or null if it is missing, all zeros or too long."""
    code = extract_digits(text)
    return nullifzero(when(length(code).between(1, CODE_DIGITS), code).cast("int"))
