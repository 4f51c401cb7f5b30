"""Date and timestamp parsing, independent of locale, time zone and the current date."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    overlay,
    raise_error,
    regexp_replace,
    right,
    to_timestamp_ntz,
    try_to_date,
    try_to_timestamp,
    when,
    year,
)

from hoistway.functions.names import ColumnOrName, column
from hoistway.functions.values import array_literal

# Spark's parsers accept padding and partial dates, so validate the format with a regex first.
_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_MONTH_FIRST = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_SHORT_YEAR = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"

# Regex fragments for the numeric fields and optional sections of a Spark datetime pattern.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H", "h", "m", "s"], "[0-9]{1,2}"),
    "[": "(?:",
    "]": ")?",
}

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
CENTURY_PIVOT = 69

MONTH_NAMES = "January February March April May June July August September October November December".split()


def parse_timestamp(
    text: ColumnOrName, formats: Sequence[str] = (), *, strict: bool = False
) -> Column:
    """Parse 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'M/d/yyyy' as `timestamp_ntz`.

    `formats` lists fallback Spark datetime patterns. Unparseable values return null, or fail the
    job if `strict` is set.
    """
    text_col = column(text)
    iso_text = when(text_col.rlike(_ISO_TIME), text_col).when(
        text_col.rlike(_MONTH_FIRST), regexp_replace(text_col, _MONTH_FIRST, "$3-$1-$2")
    )
    parsed = iso_text.try_cast("timestamp_ntz")
    if formats:
        parsed = coalesce(parsed, parse_formats(text_col, formats))
    return _raise_if_unparsed(parsed, text_col) if strict else parsed


def parse_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse with the first Spark pattern that matches exactly and yields a valid timestamp.

    Returns null if none does.
    """
    text_col = column(text)
    candidates = [lit(None).cast("timestamp_ntz")]
    for pattern in formats:
        is_valid = try_to_timestamp(text_col, lit(pattern)).isNotNull()
        is_match = text_col.rlike(_format_to_regex(pattern)) & is_valid
        candidates.append(when(is_match, to_timestamp_ntz(text_col, lit(pattern))))
    return coalesce(*candidates)


def parse_date(
    text: ColumnOrName, *, pivot: int = CENTURY_PIVOT, strict: bool = False
) -> Column:
    """Parse a date like '01-Apr-23'. Other values return null, or fail the job if `strict`."""
    text_col = column(text)
    century = when(right(text_col, lit(2)) >= f"{pivot:02d}", "19").otherwise("20")
    full_year_text = overlay(text_col, century, length(text_col) - 1, 0)
    parsed = when(
        text_col.rlike(_SHORT_YEAR), try_to_date(full_year_text, "d-MMM-yyyy")
    )
    return _raise_if_unparsed(parsed, text_col) if strict else parsed


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number (1-12)."""
    return get(array_literal(MONTH_NAMES, "string"), column(month) - 1)


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract `year`, `month` and `month_name` from a date, for use in `withColumns`."""
    month = F.month(column(date))
    return {"year": year(column(date)), "month": month, "month_name": month_name(month)}


def year_month_label(date: ColumnOrName) -> Column:
    """A label like 'January-2015'."""
    parts = date_parts(date)
    return concat(parts["month_name"], lit("-"), parts["year"].cast("string"))


def _format_to_regex(pattern: str) -> str:
    """Convert a Spark datetime pattern to a regex that enforces its numeric field widths."""

    def token_to_regex(match: re.Match) -> str:
        if match["field"]:
            return _FIELD_PATTERNS.get(match[0], ".+?")
        return _FIELD_PATTERNS.get(match[0]) or re.escape(match[0].strip("'") or "'")

    return (
        r"(?i)\A"
        + re.sub(r"(?P<field>[A-Za-z])(?P=field)*|'[^']*'|.", token_to_regex, pattern)
        + r"\z"
    )


def _raise_if_unparsed(parsed: Column, text_col: Column) -> Column:
    parse_error = raise_error(concat(lit("Unreadable date: "), text_col))
    return when(parsed.isNull() & text_col.isNotNull(), parse_error).otherwise(parsed)
