"""Risk scores of inspection orders: coverage, imputation and summary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from hoistway.functions.values import is_finite
from hoistway.operators.aggregates import key_value_map, percent, score_summary
from hoistway.operators.cleaning import drop_missing, impute_from_group
from hoistway.operators.filters import filter_missing, is_missing
from hoistway.operators.skew import detect_hot_keys, salted_join
from hoistway.plans.options import ReadOptions
from hoistway.schemas import DEVICE, INSPECTION, INSPECTION_TYPE, RISK
from hoistway.sources.csv_tables import write_csv
from hoistway.sources.tables import read_table, table_path, write_table
from hoistway.storage import join_path, require_disjoint_paths, create_run_dir


def fill_risk_scores(orders: DataFrame) -> DataFrame:
    """Impute missing scores with the device's maximum and record their origin in `score_source`.

    Low scores mean low risk, so the maximum is conservative, while 0 would understate risk most.
    """
    imputed = impute_from_group(orders, DEVICE, RISK, "score_source")
    return imputed.replace("group", "device", "score_source")


def run_impute_risk(
    spark: SparkSession, orders: str, output: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Impute missing risk scores and export the orders that remain unscored.

    All orders are written to `<output>/imputed_orders`, whose `scored=true` partition can be read
    as a standalone table. Unscored orders are also written as CSV to `<output>/unscored_orders`.
    """
    require_disjoint_paths(spark, output, orders)
    imputed = fill_risk_scores(options.read(spark, orders, "inspection_orders"))
    flagged = imputed.withColumn("scored", col(RISK).isNotNull())
    stored = write_table(
        flagged, join_path(output, "imputed_orders"), partition_by=["scored"]
    )
    unscored = stored.filter(~col("scored")).drop("scored", "score_source")
    write_csv(unscored, join_path(output, "unscored_orders"))
    return stored.drop("scored")


def impute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with missing risk scores imputed from the same device where possible."""
    orders_path = table_path(spark, data_dir, "inspection_orders")
    return run_impute_risk(spark, orders_path, create_run_dir(spark, "risk"))


def unscored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that have no risk score before imputation."""
    return filter_missing(read_table(spark, data_dir, "inspection_orders"), RISK).drop(
        RISK
    )


def device_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum risk score and distinct score count for each device."""
    orders = read_table(spark, data_dir, "inspection_orders")
    return key_value_map(orders, DEVICE, RISK, distinct="n_distinct_scores")


def risk_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders missing a risk score before and after per-device imputation."""
    orders = read_table(spark, data_dir, "inspection_orders")
    device_counts = orders.groupBy(DEVICE).agg(
        F.count("*").alias("orders"),
        count_if(is_missing(orders, RISK)).alias("missing"),
    )
    can_impute = col(DEVICE).isNotNull() & (col("missing") < col("orders"))

    def sum_or_zero(count: Column | str) -> Column:
        return coalesce(F.sum(count), lit(0))

    n_orders = sum_or_zero("orders")
    n_missing_before = sum_or_zero("missing")
    n_missing_after = sum_or_zero(when(~can_impute, col("missing")))
    return device_counts.agg(
        n_orders.alias("n_orders"),
        n_missing_before.alias("n_missing_before"),
        (n_missing_before - n_missing_after).alias("n_filled"),
        n_missing_after.alias("n_missing_after"),
        percent(n_missing_before, n_orders).alias("percent_missing_before"),
        percent(n_missing_after, n_orders).alias("percent_missing_after"),
    )


def risk_by_inspection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of order risk scores by inspection type."""
    orders = read_table(spark, data_dir, "inspection_orders")
    scores = drop_missing(orders.select(INSPECTION, RISK)).filter(is_finite(RISK))
    inspections = read_table(spark, data_dir, "inspections")
    types = drop_missing(inspections.select(INSPECTION, INSPECTION_TYPE)).distinct()
    joined = salted_join(
        scores, types, INSPECTION, "inner", detect_hot_keys(scores, INSPECTION)
    )
    summary = score_summary(joined, INSPECTION_TYPE, RISK)
    return summary.toDF(INSPECTION_TYPE, "n_orders", "mean_risk", "std_risk")
