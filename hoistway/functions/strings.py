"""Column expressions for addresses and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_substr,
    replace,
    substring,
    upper,
)

from hoistway.functions.names import ColumnOrName, column, columns
from hoistway.functions.values import differs


def address_region(address: ColumnOrName) -> dict[str, Column]:
    """Extract `province` and `country` from an address suffix like 'ON CA', for `withColumns`."""
    address_col = column(address)
    return {
        "province": substring(address_col, -5, 2),
        "country": substring(address_col, -2, 2),
    }


def first_token(text: ColumnOrName) -> Column:
    """Return the first token delimited by Unicode whitespace, or null for blank text."""
    return regexp_substr(column(text), lit(r"(?U)\S+"))


def first_tokens_differ(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two strings differ beyond formatting: their first tokens must differ too."""
    return differs(left, right) & differs(first_token(left), first_token(right))


def upper_case(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode rules. Plain `upper` depends on the JVM locale."""
    return collate(upper(collate(column(text), "UNICODE")), "UTF8_BINARY")


def lower_case(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode rules. Plain `lower` depends on the JVM locale."""
    return collate(lower(collate(column(text), "UNICODE")), "UTF8_BINARY")


def upper_and_remove(text: ColumnOrName, term: str) -> Column:
    """Uppercase the text and remove every occurrence of `term`, even inside longer words."""
    return replace(upper_case(text), lit(term.upper()), lit(""))


def concat_text(
    cols: Sequence[ColumnOrName], sep: str = " ", fill: str = " "
) -> Column:
    """Concatenate columns with `sep`. Nulls are replaced with `fill` and keep their separator."""
    return concat_ws(sep, *[coalesce(col, lit(fill)) for col in columns(cols)])
