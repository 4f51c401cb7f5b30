"""Train/test splits and cross-validation folds with exact sizes.

Random assignment hashes a unique key with a seed, so it is deterministic across repartitioning and
task retries. `DataFrame.randomSplit` guarantees neither that nor exact sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from hoistway.functions.names import column
from hoistway.operators.ordering import Order, number_rows, row_position

TEST_SHARE = 0.25


@dataclass(frozen=True)
class Folds:
    """Settings for stratified `k`-fold cross-validation, repeated `repeats` times."""

    k: int = 5
    repeats: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if self.k < 2 or self.repeats < 1:
            raise ValueError(
                f"Validation needs two folds and one repeat at least, not {self}"
            )


def ordered_split(
    df: DataFrame, order_by: Order, test_fraction: float = TEST_SHARE
) -> DataFrame:
    """Add `row_position` and `split_name`, marking the last `test_fraction` of rows as 'test'.

    The test set size is rounded up.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    numbered_df, n_rows = number_rows(df, order_by, "row_position")
    n_train = n_rows - math.ceil(Fraction(str(test_fraction)) * n_rows)
    split_name = when(col("row_position") < n_train, "train").otherwise("test")
    return numbered_df.withColumn("split_name", split_name)


def random_split(
    df: DataFrame, key: str, test_fraction: float = TEST_SHARE, seed: int = 0
) -> DataFrame:
    """Add `split_name`, marking a random `test_fraction` of rows as 'test'.

    The test set size is rounded up. The split is not stratified.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit("split"), lit(seed), column(key)))
    return ordered_split(hashed_df, ["_draw", key], test_fraction).drop(
        "_draw", "row_position"
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split_name") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split_name") == "test")


def stratified_folds(
    df: DataFrame, key: str, label: str, folds: Folds = Folds()
) -> DataFrame:
    """Return one fold assignment per key and repeat: key, `repeat_no`, label and `fold_no`.

    Each repeat groups the rows by label, orders them randomly and assigns folds round-robin. Fold
    sizes therefore differ by at most one, both overall and per label.
    """
    repeat_no = explode(sequence(lit(0), lit(folds.repeats - 1))).alias("repeat_no")
    hashed_df = df.select(column(key), repeat_no, column(label)).withColumns(
        {
            "_label_draw": xxhash64(lit(folds.seed), "repeat_no", column(label)),
            "_row_draw": xxhash64(lit(folds.seed), "repeat_no", column(key)),
        }
    )
    numbered_df = row_position(
        hashed_df, ["repeat_no", "_label_draw", label, "_row_draw", key], "_turn"
    )
    fold_no = (col("_turn") % folds.k).cast("int").alias("fold_no")
    return numbered_df.select(column(key), "repeat_no", column(label), fold_no)
