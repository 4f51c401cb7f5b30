"""Column name helpers. Source headers and category levels can contain dots, spaces and brackets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Escape `name` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnOrName) -> Column:
    """Resolve a literal column name to a Column. Column expressions are returned unchanged."""
    return F.col(quote(source)) if isinstance(source, str) else source


def as_list(cols: ColumnOrName | Sequence[ColumnOrName]) -> list:
    """Normalize a single column or a sequence of columns to a list."""
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def columns(cols: ColumnOrName | Sequence[ColumnOrName]) -> list[Column]:
    return [column(col) for col in as_list(cols)]


def normalize_name(header: str) -> str:
    """Uppercase a header and remove its spaces so column names match across source files."""
    return header.upper().replace(" ", "")
