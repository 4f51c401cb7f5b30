"""Split each entity's events into one held-out event and the remaining history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from hoistway.functions.names import column, columns
from hoistway.operators.aggregates import group_by_non_null_keys, nulls_last
from hoistway.operators.filters import filter_missing
from hoistway.operators.joins import lookup
from hoistway.operators.skew import detect_hot_keys


def split_current_history(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    event: str,
    current: str = "latest",
    carry: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Flag each entity's held-out event with `is_current`, dropping rows with a missing key.

    The event is taken from the 'latest' or 'earliest' row by `order_by`; nulls rank last in both
    cases. All rows with that `event` id are flagged, so duplicates and corrections cannot leak
    into the history. For each column in `carry`, `current_<name>` holds the value from the
    selected row. `order_by` must include `event` and `carry`.

    The row is selected by aggregating and joining back, because a window would sort all rows of a
    hot key in one task. Pass the materialized result of `get_current_events` for the same
    arguments as `stored` to scan `df` once instead of three times.
    """
    events = (
        get_current_events(df, key, order_by, event, current, carry)
        if stored is None
        else stored
    )
    keyed_events = filter_missing(events, key, missing=False)
    hot = None if stored is None else detect_hot_keys(keyed_events, key, "n_rows")
    return (
        lookup(
            filter_missing(df, key, missing=False),
            keyed_events.drop("n_rows"),
            key,
            "inner",
            hot,
        )
        .withColumn("is_current", column(event).eqNullSafe(col("_current_event")))
        .drop("_current_event")
    )


def get_current_events(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    event: str,
    current: str = "latest",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `n_rows` and the event `split_current_history` holds out per key, including null."""
    if not {event, *carry} <= set(order_by):
        raise ValueError("order_by must include the event id and the carried columns")
    row = struct(*columns(order_by))
    if current == "latest":
        current_row = F.max(row)
    elif current == "earliest":
        current_row = min_by(row, nulls_last(order_by))
    else:
        raise ValueError(f"current must be 'latest' or 'earliest', not {current!r}")
    return group_by_non_null_keys(df, [], also=[key]).agg(
        count("*").alias("n_rows"),
        current_row[event].alias("_current_event"),
        *[current_row[name].alias(f"current_{name}") for name in carry],
    )
