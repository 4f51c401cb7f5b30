"""DuckDB reference queries for the alteration reports."""

from hoistway.plans.devices_sql import build_register_full_join_sql

REGISTER_ALTERATIONS_SQL = build_register_full_join_sql("alterations")

FREQUENTLY_ALTERED_ROWS_SQL = f"""
SELECT * EXCLUDE (found_in),
       count(*) OVER (PARTITION BY elevatingdevicesnumber, locationofdevice) AS n_group_rows
FROM ({REGISTER_ALTERATIONS_SQL})
WHERE found_in = 'both'
QUALIFY n_group_rows > 5
"""

FREQUENTLY_ALTERED_DEVICES_SQL = f"""
SELECT elevatingdevicesnumber, locationofdevice, count(*) AS n_rows,
       count(alterationtype) AS n_type, count(statusofalterationrequest) AS n_status
FROM ({FREQUENTLY_ALTERED_ROWS_SQL})
GROUP BY 1, 2
"""

ALTERATION_COMBINATIONS_SQL = f"""
SELECT alterationtype, statusofalterationrequest, count(*) AS n_rows,
       count(*) FILTER (found_in = 'both') AS n_registered, count(*) OVER () AS n_combinations
FROM ({REGISTER_ALTERATIONS_SQL})
WHERE alterationtype IS NOT NULL AND statusofalterationrequest IS NOT NULL
GROUP BY 1, 2
"""
