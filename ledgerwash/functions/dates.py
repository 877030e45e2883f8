"""Strict parsing of dates and times of day, independent of time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    month,
    regexp_replace,
    struct,
    substring_index,
    year,
)

from ledgerwash.functions.text import whole_match

ISO_LAYOUT = "y-m-d"
UNKNOWN_MONTH = "unknown"

_DATE_PARTS = {"y": r"((?!0000)\d{4})", "m": r"(\d\d?)", "d": r"(\d\d?)"}
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


def date_layout(layout: str) -> str:
    """Validate and return a layout for ``parse_date``. Raise ``ValueError`` if it is invalid."""
    if any(layout.count(symbol) != 1 for symbol in _DATE_PARTS):
        raise ValueError(f"A date layout needs y, m and d once each, not {layout!r}.")
    return layout


def parse_date(text: Column, layout: str = ISO_LAYOUT) -> Column:
    """Parse a Gregorian date, returning null if it is invalid.

    ``layout`` consists of the letters y (four digits), m and d (one or two digits each) and the
    separators between them, such as "d/m/y".
    """
    parts = [symbol for symbol in date_layout(layout) if symbol in _DATE_PARTS]
    pattern = "".join(_DATE_PARTS.get(symbol) or re.escape(symbol) for symbol in layout)
    matched = whole_match(text, pattern)
    if layout != ISO_LAYOUT:
        iso_replacement = "-".join(f"${parts.index(symbol) + 1}" for symbol in "ymd")
        matched = regexp_replace(matched, pattern, iso_replacement)
    return matched.try_cast("date")


def first_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a date with the first matching layout, returning null if none matches."""
    return coalesce(*(parse_date(text, layout) for layout in layouts))


def parse_date_candidates(text: Column, layouts: Sequence[str]) -> Column:
    """Return all valid parses as an array of (1-based layout index, day), in layout order."""
    candidates = (
        struct(lit(index).alias("layout"), parse_date(text, layout).alias("day"))
        for index, layout in enumerate(layouts, start=1)
    )
    return F.filter(array(*candidates), lambda candidate: candidate["day"].isNotNull())


def parse_time(text: Column) -> Column:
    """Parse hour:minute:second and zero-pad each part: "9:5:3" becomes "09:05:03"."""
    return regexp_replace(whole_match(text, _TIME_OF_DAY), r"(?<!\d)\d(?!\d)", "0$0")


def month_label(date: Column) -> Column:
    """Format a date as year and month, like "2024-03", or return "unknown" for null."""
    return coalesce(substring_index(date.cast("string"), "-", 2), lit(UNKNOWN_MONTH))


def month_number(date: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)
