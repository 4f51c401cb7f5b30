"""DuckDB SQL queries for the order reports."""

from hoistway.plans.inspections_sql import CLEAN_INSPECTIONS_SQL, parse_timestamp_sql

_HAS_ORDER = (
    "EXISTS (FROM inspection_orders o WHERE o.inspectionnumber = i.inspectionnumber)"
)


def _marker_to_null_sql(col_name: str) -> str:
    markers = "'', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan'"
    return f"CASE WHEN {col_name} NOT IN ({markers}) THEN {col_name} END AS {col_name}"


CLEAN_ORDERS_SQL = f"""
SELECT inspectionnumber, elevatingdevicesnumber, {parse_timestamp_sql("dateofissue")} AS issued_at,
       coalesce(directive, ' ') AS directive,
       coalesce(inspectionsadditionalinformation, ' ') AS inspectionsadditionalinformation,
       coalesce(directive, ' ') || ' ' || coalesce(inspectionsadditionalinformation, ' ')
           AS directivewithinformation,
       CASE WHEN NOT isnan(riskscore) THEN riskscore ELSE 0 END AS riskscore
FROM inspection_orders
"""

ORDERS_CSV_ROUND_TRIP_SQL = f"""
SELECT inspectionnumber, elevatingdevicesnumber, {_marker_to_null_sql("dateofissue")},
       {_marker_to_null_sql("directive")}, {_marker_to_null_sql("inspectionsadditionalinformation")},
       CASE WHEN NOT isnan(riskscore) THEN riskscore END AS riskscore
FROM inspection_orders
"""

READABLE_ORDER_TEXTS_SQL = """
SELECT inspectionnumber, elevatingdevicesnumber,
       coalesce(directive, 'N/A') || ' - ' || coalesce(inspectionsadditionalinformation, 'N/A')
           AS directivewithinformation
FROM inspection_orders
"""

_ISSUE_ORDER = """
    issued_at, inspectionnumber, elevatingdevicesnumber, directivewithinformation, riskscore
"""

EARLIEST_ORDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ISSUE_ORDER}) - 1 AS row_position, {_ISSUE_ORDER}
FROM ({CLEAN_ORDERS_SQL})
QUALIFY row_position < 5
"""

INSPECTIONS_WITHOUT_ORDERS_SQL = f"SELECT * FROM inspections i WHERE NOT {_HAS_ORDER}"

INSPECTIONS_WITH_ORDERS_SQL = f"SELECT * FROM inspections i WHERE {_HAS_ORDER}"

INSPECTION_ORDER_FLAGS_SQL = f"""
SELECT inspectionnumber, elevatingdevicesnumber, {_HAS_ORDER} AS has_order FROM inspections i
"""

ORDER_COVERAGE_BY_OUTCOME_SQL = f"""
SELECT inspectionoutcome, count(*) AS n_rows, count(*) FILTER (has_order) AS n_with_orders,
       100 * n_with_orders / n_rows AS percent_with_orders
FROM (SELECT inspectionoutcome, {_HAS_ORDER} AS has_order FROM ({CLEAN_INSPECTIONS_SQL}) i)
WHERE inspectionoutcome IS NOT NULL
GROUP BY 1
"""
