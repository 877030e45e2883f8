"""Unicode-aware text cleaning. All functions preserve nulls."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

# Unicode whitespace: the separators (category Z), U+0009-000D, U+001C-001F and U+0085.
# The highest code point is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_CLASS = r"\p{Z}\t-\r\x1C-\x1F\x85"

_CASED_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"

# Java matches a character class of individually listed Latin-1 characters with a single table
# lookup, which is several times faster than ranges or Unicode properties.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_WORD = "[{}][{}]*+".format(
    *(
        "".join(filter(is_case, _LATIN_LETTERS))
        for is_case in (str.isupper, str.islower)
    )
)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Blank text becomes empty, not null."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column) -> Column:
    """Trim and lowercase text for case-insensitive comparison. Accents are preserved."""
    return lower(trim(text))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded_or_null(text: Column) -> Column:
    """Like ``fold``, but blank text becomes null."""
    return lower(non_empty(trim(text)))


def extract_digits(text: Column) -> Column:
    """Keep only the ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def whole_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    padding = f"[{SPACE_CLASS}]*+"
    return non_empty(regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1))


def strip_special(text: Column) -> Column:
    """Remove everything except letters, numbers, underscores and whitespace, in any script."""
    return regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{SPACE_CLASS}]+", "")


def title_case(text: Column) -> Column:
    """Capitalise each run of cased characters, then trim: "d'ávila" becomes "D'Ávila".

    Most values are already in title case and take a fast path. ``initcap`` only treats spaces as
    word boundaries, so text containing anything but letters and spaces is first split into runs.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED_CLASS}]+|[^{_CASED_CLASS}]+"), 0)
    return (
        when(text.rlike(rf"\A{_LATIN_WORD}(?:[ '-]{_LATIN_WORD})*+\z"), text)
        .when(text.rlike(rf"\A[ {_LATIN_LETTERS}]*+\z"), initcap(F.trim(text)))
        .otherwise(trim(array_join(transform(runs, initcap), "")))
    )


def lookup_standard_name(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Look up the trimmed text in ``synonyms`` (case-sensitive), returning null if not found."""
    entries = (lit(part) for entry in synonyms.items() for part in entry)
    return try_element_at(create_map(*entries), trim(text))


def map_synonyms(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Replace known synonyms with their standard name, leaving other text unchanged."""
    return coalesce(lookup_standard_name(text, synonyms), text)


def layout_pattern(text: Column) -> Column:
    """Convert text to its format pattern: "R$ 12,50" becomes "A$ 99,99".

    Each digit becomes 9, each run of letters A, and each run of whitespace a single space.
    """
    masked = regexp_replace(trim(text), "[0-9]", "9")
    return regexp_replace(
        regexp_replace(masked, r"\p{L}+", "A"), f"[{SPACE_CLASS}]+", " "
    )
