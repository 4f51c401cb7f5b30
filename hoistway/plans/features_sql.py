"""DuckDB SQL for the training tables."""

from hoistway.plans.inspections_sql import CLEAN_INSPECTIONS_SQL, MERGED_INSPECTIONS_SQL
from hoistway.plans.orders_sql import CLEAN_ORDERS_SQL


def build_history_ctes(cleaned_sql: str = CLEAN_INSPECTIONS_SQL) -> str:
    """Build the CTEs for labelled `devices` and their `sparse` and `dense` history counts."""
    return f"""
    history AS (
        SELECT *, first_value(inspectionoutcome) OVER latest_first AS current_outcome
        FROM ({cleaned_sql})
        WHERE elevatingdevicesnumber IS NOT NULL
        WINDOW latest_first AS (
            PARTITION BY elevatingdevicesnumber
            ORDER BY inspected_at DESC NULLS LAST, inspectionnumber DESC,
                     inspectionoutcome DESC NULLS LAST
        )
        QUALIFY inspectionnumber <> first_value(inspectionnumber) OVER latest_first
            AND current_outcome IS NOT NULL
    ),
    labels AS (
        SELECT current_outcome,
               row_number() OVER (ORDER BY min(elevatingdevicesnumber)) - 1 AS label
        FROM history
        GROUP BY 1
    ),
    devices AS (
        SELECT DISTINCT elevatingdevicesnumber, current_outcome, label
        FROM history JOIN labels USING (current_outcome)
    ),
    sparse AS (
        SELECT elevatingdevicesnumber, kind = 'inspectionoutcome' AS is_outcome, category,
               upper(kind) || '_' || category AS feature, count(*) AS n
        FROM history UNPIVOT (category FOR kind IN (inspectiontype, inspectionoutcome))
        GROUP BY ALL
    ),
    dense AS (
        SELECT elevatingdevicesnumber, is_outcome, feature, coalesce(n, 0) AS n
        FROM (SELECT * FROM devices, (SELECT DISTINCT is_outcome, feature FROM sparse))
        LEFT JOIN sparse USING (elevatingdevicesnumber, is_outcome, feature)
    )
    """


DEVICE_FEATURES_SQL = f"""
WITH {build_history_ctes()},
lists AS (
    SELECT elevatingdevicesnumber, list(feature ORDER BY is_outcome, feature) AS features,
           list(n ORDER BY is_outcome, feature) AS counts
    FROM sparse
    GROUP BY 1
),
texts AS (
    SELECT DISTINCT ON (history.elevatingdevicesnumber)
           history.elevatingdevicesnumber, directivewithinformation
    FROM history JOIN ({CLEAN_ORDERS_SQL}) USING (inspectionnumber)
    ORDER BY issued_at DESC NULLS LAST, directivewithinformation DESC
)
SELECT elevatingdevicesnumber, coalesce(features, []) AS features, coalesce(counts, []) AS counts,
       current_outcome, label, coalesce(directivewithinformation, ' ') AS directivewithinformation
FROM devices
LEFT JOIN lists USING (elevatingdevicesnumber)
LEFT JOIN texts USING (elevatingdevicesnumber)
"""

DEVICE_HISTORY_FEATURES_SQL = f"""
WITH {build_history_ctes(MERGED_INSPECTIONS_SQL)},
lists AS (
    SELECT elevatingdevicesnumber, list(n ORDER BY is_outcome, feature) AS counts
    FROM dense
    GROUP BY 1
)
SELECT elevatingdevicesnumber, coalesce(counts, []) AS counts, current_outcome, label
FROM devices LEFT JOIN lists USING (elevatingdevicesnumber)
"""
