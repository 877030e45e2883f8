"""Column expressions for parsing the raw text of CSV records.

Fields are comma-separated. A field that starts with a double quote may contain commas, line breaks
and doubled quotes. Quotes elsewhere are literal, and backslashes are always literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and data tools.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUOTE = '"'

# A line's scan result is one integer: COMMA times the separator count, plus these bit flags.
# FLAWED: a quoted field has text after its closing quote. OPEN: the line ends inside quotes.
# BADLY_CLOSED: the malformed field is the one that was already open at the start of the line.
FLAWED, OPEN, BADLY_CLOSED, COMMA = 1, 2, 4, 8
EMPTY_SCAN = -COMMA

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def field_count(text: Column) -> Column:
    """Return the number of fields in a record, or null if a quoted field is malformed."""
    return when(
        ~text.contains(QUOTE) | text.rlike(_WELL_FORMED), _count_separators(text) + 1
    )


def split_fields(text: Column) -> Column:
    """Split a well-formed record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(text.contains(QUOTE), transform(fields, _unquote)).otherwise(
        split(text, ",")
    )


def scan_outside_quotes(line: Column) -> Column:
    """Scan a line as the start of a record. Return ``EMPTY_SCAN`` for an empty line."""
    return when(line == "", EMPTY_SCAN).otherwise(_scan_line(line))


def scan_inside_quotes(line: Column) -> Column:
    """Scan a line from inside a quoted field. Return ``EMPTY_SCAN`` if that field stays open."""
    return (
        when(~line.contains(QUOTE) | line.rlike(rf"\A{_QUOTED_TEXT}\z"), EMPTY_SCAN)
        .when(line.rlike(rf'\A{_QUOTED_TEXT}"[^,]'), BADLY_CLOSED | FLAWED)
        .otherwise(_scan_line(concat(lit(QUOTE), line)))
    )


def null_if_token(field: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~field.isin(*NULL_TOKENS), field)


def _scan_line(line: Column) -> Column:
    flags = (
        when(~line.contains(QUOTE) | line.rlike(_WELL_FORMED), 0)
        .when(line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'), OPEN)
        .when(line.rlike(rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z'), OPEN | FLAWED)
        .otherwise(FLAWED)
    )
    return _count_separators(line) * COMMA + flags


def _count_separators(text: Column) -> Column:
    separator_count = regexp_count(text, lit(rf"\G{_ANY_FIELD},"))
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return when(text.contains(QUOTE), separator_count).otherwise(comma_count)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        substring(field, 2, length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    return when(field.startswith(QUOTE), unquoted).otherwise(field)
