"""Text features that are robust to case, accents, symbols and minor typos."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
)

from ledgerwash.functions.text import SPACE_CLASS, strip_special

_ACCENTED = "àáâãäçèéêëìíîïñòóôõöùúûüý"
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents and symbols, and trim and collapse whitespace."""
    unaccented = translate(lower(strip_special(text)), _ACCENTED, _UNACCENTED)
    return trim(regexp_replace(unaccented, f"[{SPACE_CLASS}]+", " "))


def split_words(text: Column) -> Column:
    """Split ``normalize_text`` output into words."""
    return split(text, " ")


def character_ngrams(text: Column, size: int) -> Column:
    """Return the distinct character n-grams of ``normalize_text`` output, padded with a space at each end."""
    padded = concat(lit(" "), text, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit(f"(?=(.{{{size}}}))"), 1))
