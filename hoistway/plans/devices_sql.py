"""DuckDB reference queries for the reports on devices and their inspections."""

from hoistway.plans.inspections_sql import TIMED_INSPECTIONS_SQL
from hoistway.plans.register_sql import DEVICE_REGISTER_SQL

_SAME_DEVICE_FILTER = "WHERE elevatingdevicesnumber = register.elevatingdevicesnumber"


def build_register_full_join_sql(table: str) -> str:
    """Build the SQL for a full outer join of the register with `table`."""
    return f"""
    SELECT * EXCLUDE (in_register, in_other),
           CASE WHEN in_register AND in_other THEN 'both'
                WHEN in_register THEN 'register'
                ELSE '{table}' END AS found_in
    FROM (SELECT *, true AS in_register FROM ({DEVICE_REGISTER_SQL}))
    FULL JOIN (SELECT *, true AS in_other FROM {table}) USING (elevatingdevicesnumber)
    """


REGISTER_INSPECTIONS_SQL = f"""
SELECT * REPLACE (
    CASE WHEN inspectionoutcome IS NOT NULL
          AND 100 * count(*) OVER (PARTITION BY inspectionoutcome) < count(*) OVER ()
         THEN 'Other' ELSE inspectionoutcome END AS inspectionoutcome
)
FROM ({DEVICE_REGISTER_SQL}) LEFT JOIN inspections USING (elevatingdevicesnumber)
"""

REGISTER_OUTCOME_COUNTS_SQL = f"""
SELECT inspectionoutcome, count(*) AS n_rows
FROM ({REGISTER_INSPECTIONS_SQL})
WHERE inspectionoutcome IS NOT NULL
GROUP BY 1
"""

REGISTER_INSPECTIONS_OUTER_SQL = build_register_full_join_sql("inspections")

INSPECTION_DEVICE_DETAILS_SQL = """
SELECT elevatingdevicesnumber, * EXCLUDE (elevatingdevicesnumber)
FROM inspections
JOIN licences USING (elevatingdevicesnumber)
JOIN installations USING (elevatingdevicesnumber)
"""

MEAN_INSPECTIONS_PER_DEVICE_SQL = f"""
SELECT count(DISTINCT elevatingdevicesnumber) AS n_devices,
       count(inspectionnumber) AS n_inspection_rows,
       count(*) AS n_merged_rows,
       n_merged_rows / nullif(n_devices, 0) AS rows_per_device,
       n_inspection_rows / nullif(n_devices, 0) AS inspections_per_device
FROM ({REGISTER_INSPECTIONS_SQL})
"""

DEVICE_OVERVIEW_SQL = f"""
SELECT elevatingdevicesnumber,
       (SELECT count(*) FROM inspections {_SAME_DEVICE_FILTER}) AS n_inspections,
       (SELECT count(*) FROM inspection_orders {_SAME_DEVICE_FILTER}) AS n_orders,
       (SELECT count(*) FROM alterations {_SAME_DEVICE_FILTER}) AS n_alterations,
       (SELECT count(*) FROM incidents {_SAME_DEVICE_FILTER}) AS n_incidents,
       (SELECT max(inspected_at) FROM ({TIMED_INSPECTIONS_SQL}) {_SAME_DEVICE_FILTER})
           AS last_inspected_at,
       (SELECT max(riskscore) FROM inspection_orders {_SAME_DEVICE_FILTER} AND NOT isnan(riskscore))
           AS max_riskscore
FROM (SELECT DISTINCT elevatingdevicesnumber FROM ({DEVICE_REGISTER_SQL})) AS register
"""
