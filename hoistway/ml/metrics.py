"""Classification metrics. Null predictions count as incorrect; empty input gives null scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from hoistway.functions.names import column, columns


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy`, optionally grouped by the `by` columns."""
    n_correct = count_if(column(label) == column(prediction))
    return df.groupBy(*columns(by)).agg(
        count("*").alias("n_rows"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, count("*")).alias("accuracy"),
    )


def weighted_precision(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `weighted_precision` along with the columns returned by `accuracy`.

    Per-class precision is averaged, weighted by support (the number of rows with that label). A
    class that is never predicted has precision 0.
    """
    class_entries = array(
        struct(column(label).alias("class"), lit(True).alias("is_truth")),
        struct(column(prediction).alias("class"), lit(False).alias("is_truth")),
    )
    class_counts_df = (
        df.select(
            *columns(by),
            (column(label) == column(prediction)).alias("hit"),
            inline(class_entries),
        )
        .groupBy(*columns(by), "class")
        .agg(
            count_if("is_truth").alias("actual"),
            count_if(~col("is_truth")).alias("predicted"),
            count_if(col("is_truth") & col("hit")).alias("correct"),
        )
    )
    precision = coalesce(try_divide("correct", "predicted"), lit(0.0))
    n_rows = F.sum("actual")
    n_correct = F.sum("correct")
    return class_counts_df.groupBy(*columns(by)).agg(
        coalesce(n_rows, lit(0)).alias("n_rows"),
        coalesce(n_correct, lit(0)).alias("n_correct"),
        try_divide(n_correct, n_rows).alias("accuracy"),
        try_divide(F.sum(precision * col("actual")), n_rows).alias(
            "weighted_precision"
        ),
    )
