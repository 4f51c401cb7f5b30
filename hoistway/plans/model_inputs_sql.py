"""DuckDB SQL queries for the ordered train/test split and scaled history counts."""

from hoistway.plans.features_sql import build_history_ctes

SPLIT_CTES = f"""
{build_history_ctes()},
split AS (
    SELECT elevatingdevicesnumber, current_outcome,
           row_number() OVER (ORDER BY elevatingdevicesnumber) - 1 AS row_position,
           CASE WHEN row_position < 3 * count(*) OVER () // 4 THEN 'train' ELSE 'test' END
               AS split_name
    FROM devices
)
"""


def _build_scaling_sql(centre_expr: str, scale_expr: str) -> str:
    return f"""
    WITH {SPLIT_CTES},
    fitted AS (
        SELECT feature, {centre_expr} AS centre, coalesce(nullif({scale_expr}, 0), 1) AS divisor
        FROM dense JOIN split USING (elevatingdevicesnumber)
        WHERE split_name = 'train'
        GROUP BY 1
    ),
    vectors AS (
        SELECT elevatingdevicesnumber,
               list((n - centre) / divisor ORDER BY is_outcome, feature) AS scaled
        FROM dense JOIN fitted USING (feature)
        GROUP BY 1
    )
    SELECT elevatingdevicesnumber, split_name,
           CASE WHEN count(*) OVER () > 1 THEN coalesce(scaled, []) END AS scaled
    FROM split LEFT JOIN vectors USING (elevatingdevicesnumber)
    """


ORDERED_DEVICE_SPLIT_SQL = f"WITH {SPLIT_CTES} FROM split"

STANDARD_SCALED_FEATURES_SQL = _build_scaling_sql("avg(n)", "stddev_pop(n)")

MINMAX_SCALED_FEATURES_SQL = _build_scaling_sql("min(n)", "max(n) - min(n)")

ROBUST_SCALED_FEATURES_SQL = _build_scaling_sql(
    "quantile_cont(n, 0.5)", "quantile_cont(n, 0.75) - quantile_cont(n, 0.25)"
)
