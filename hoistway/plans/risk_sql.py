"""The risk-score reports in DuckDB SQL."""

IMPUTE_RISK_SCORES_SQL = """
WITH own AS (
    SELECT * EXCLUDE (riskscore), CASE WHEN NOT isnan(riskscore) THEN riskscore END AS own_score
    FROM inspection_orders
),
both_scores AS (
    SELECT *, CASE WHEN elevatingdevicesnumber IS NOT NULL
                   THEN max(own_score) OVER (PARTITION BY elevatingdevicesnumber) END AS highest
    FROM own
)
SELECT * EXCLUDE (own_score, highest), coalesce(own_score, highest) AS riskscore,
       CASE WHEN own_score IS NOT NULL THEN 'own'
            WHEN highest IS NOT NULL THEN 'device'
            ELSE 'none' END AS score_source
FROM both_scores
"""

UNSCORED_ORDERS_SQL = """
SELECT * EXCLUDE (riskscore) FROM inspection_orders WHERE isnan(riskscore) IS NOT FALSE
"""

DEVICE_RISK_SCORES_SQL = """
SELECT elevatingdevicesnumber, max(riskscore) AS riskscore,
       count(DISTINCT riskscore) AS n_distinct_scores
FROM inspection_orders
WHERE elevatingdevicesnumber IS NOT NULL AND NOT isnan(riskscore)
GROUP BY 1
"""

RISK_SCORE_COVERAGE_SQL = f"""
SELECT count(*) AS n_orders,
       count(*) FILTER (score_source <> 'own') AS n_missing_before,
       count(*) FILTER (score_source = 'device') AS n_filled,
       count(*) FILTER (score_source = 'none') AS n_missing_after,
       100 * n_missing_before / nullif(n_orders, 0) AS percent_missing_before,
       100 * n_missing_after / nullif(n_orders, 0) AS percent_missing_after
FROM ({IMPUTE_RISK_SCORES_SQL})
"""

RISK_BY_INSPECTION_TYPE_SQL = """
SELECT inspectiontype, count(*) AS n_orders, avg(riskscore) AS mean_risk,
       stddev_pop(riskscore) AS std_risk
FROM inspection_orders
JOIN (SELECT DISTINCT inspectionnumber, inspectiontype FROM inspections) USING (inspectionnumber)
WHERE isfinite(riskscore) AND inspectiontype IS NOT NULL
GROUP BY 1
"""
