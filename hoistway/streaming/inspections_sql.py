"""DuckDB SQL equivalent of the inspection stream's final table."""

from hoistway.plans.inspections_sql import TIMED_INSPECTIONS_SQL

CURRENT_INSPECTIONS_SQL = f"""
SELECT elevatingdevicesnumber, inspectionnumber, inspected_at, inspectiontype, inspectionoutcome,
       count(*) OVER (PARTITION BY elevatingdevicesnumber) AS n_rows
FROM ({TIMED_INSPECTIONS_SQL})
WHERE elevatingdevicesnumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY elevatingdevicesnumber
    ORDER BY inspected_at DESC NULLS LAST, inspectionnumber DESC,
             inspectionoutcome DESC NULLS LAST, inspectiontype DESC NULLS LAST
) = 1
"""
