"""DuckDB SQL queries for the inspection reports."""


def parse_timestamp_sql(col_name: str) -> str:
    """Return a SQL expression that parses a string column as a timestamp."""
    return f"""
    CASE WHEN regexp_matches({col_name}, '^0000|/0000$') THEN NULL
         WHEN regexp_full_match({col_name}, '\\d{{4}}-\\d\\d-\\d\\d')
              THEN try_strptime({col_name}, '%Y-%m-%d')
         WHEN regexp_full_match({col_name}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
              THEN try_strptime({col_name}, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match({col_name}, '\\d\\d?/\\d\\d?/\\d{{4}}')
              THEN try_strptime({col_name}, '%m/%d/%Y') END
    """


def _collapse_rare_sql(col_name: str, min_rows: int) -> str:
    return f"""
    CASE WHEN count({col_name}) OVER (PARTITION BY {col_name}) BETWEEN 1 AND {min_rows - 1}
         THEN 'Other' ELSE {col_name} END AS {col_name}
    """


TIMED_INSPECTIONS_SQL = f"""
SELECT inspectionnumber, elevatingdevicesnumber,
       {parse_timestamp_sql("earliest_inspection_date")} AS inspected_at, inspectiontype, inspectionoutcome
FROM inspections
"""

CLEAN_INSPECTIONS_SQL = f"""
SELECT * REPLACE ({_collapse_rare_sql("inspectionoutcome", 500)}) FROM ({TIMED_INSPECTIONS_SQL})
"""

MERGED_INSPECTIONS_SQL = f"""
SELECT * REPLACE ({_collapse_rare_sql("inspectiontype", 250)}) FROM ({CLEAN_INSPECTIONS_SQL})
"""

INSPECTION_INDICATORS_SQL = f"""
WITH named AS (
    SELECT * EXCLUDE (inspected_at),
           list_filter(
               ['INSPECTIONTYPE_' || inspectiontype, 'INSPECTIONOUTCOME_' || inspectionoutcome],
               lambda name: name IS NOT NULL
           ) AS set_names
    FROM ({CLEAN_INSPECTIONS_SQL})
),
vocabulary AS (
    SELECT coalesce(list(name ORDER BY starts_with(name, 'INSPECTIONO'), name), []) AS names
    FROM (SELECT DISTINCT unnest(set_names) AS name FROM named)
)
SELECT inspectionnumber, elevatingdevicesnumber, inspectiontype, inspectionoutcome,
       list_transform((FROM vocabulary), lambda name: list_contains(set_names, name)::INT)
           AS indicators,
       set_names
FROM named
"""

INSPECTION_LEVEL_COUNTS_SQL = f"""
WITH staged AS (
    SELECT 'raw' AS stage, inspectiontype, inspectionoutcome FROM inspections
    UNION ALL
    SELECT 'merged', inspectiontype, inspectionoutcome FROM ({MERGED_INSPECTIONS_SQL})
)
SELECT column_name, stage, category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name, stage ORDER BY count(*) DESC, category)
           AS count_rank
FROM staged UNPIVOT (category FOR column_name IN (inspectiontype, inspectionoutcome))
GROUP BY 1, 2, 3
"""

_TIME_ORDER = "inspected_at, inspectionnumber, elevatingdevicesnumber, inspectiontype"

INSPECTIONS_IN_TIME_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY {_TIME_ORDER}, inspectionoutcome) - 1 AS row_position,
       {_TIME_ORDER}, inspectionoutcome
FROM ({TIMED_INSPECTIONS_SQL})
"""

FIRST_INSPECTION_VALUES_SQL = f"""
SELECT elevatingdevicesnumber,
       arg_min(inspectionnumber, row_position) AS inspectionnumber,
       arg_min(inspected_at, row_position) AS inspected_at,
       arg_min(inspectiontype, row_position) AS inspectiontype,
       arg_min(inspectionoutcome, row_position) AS inspectionoutcome
FROM ({INSPECTIONS_IN_TIME_ORDER_SQL})
WHERE elevatingdevicesnumber IS NOT NULL
GROUP BY 1
"""

CURRENT_HISTORY_SPLIT_SQL = f"""
SELECT elevatingdevicesnumber, inspectionnumber, inspected_at, inspectionoutcome,
       inspectionnumber = first_value(inspectionnumber) OVER (
           PARTITION BY elevatingdevicesnumber
           ORDER BY inspected_at DESC NULLS LAST, inspectionnumber DESC
       ) AS is_current
FROM ({TIMED_INSPECTIONS_SQL})
WHERE elevatingdevicesnumber IS NOT NULL
"""

DEVICE_CATEGORY_COUNTS_SQL = f"""
SELECT elevatingdevicesnumber, upper(column_name) || '_' || category AS feature, count(*) AS n_rows
FROM ({MERGED_INSPECTIONS_SQL})
     UNPIVOT (category FOR column_name IN (inspectiontype, inspectionoutcome))
WHERE elevatingdevicesnumber IS NOT NULL
GROUP BY 1, 2
"""

REPEATED_INSPECTIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY inspectionnumber) AS n_group_rows
FROM inspections
QUALIFY n_group_rows > 1
"""
