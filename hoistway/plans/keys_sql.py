"""DuckDB SQL queries for the key profiling and referential integrity reports."""

from hoistway.plans.keys import FOREIGN_KEYS
from hoistway.schemas import RECORD_TABLES

SHARED_KEY_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT 'ELEVATINGDEVICESNUMBER' AS column_name, '{table}' AS table_name, count(*) AS n_rows,
           count(elevatingdevicesnumber) AS n_filled,
           count(DISTINCT elevatingdevicesnumber) AS n_distinct,
           n_rows = n_filled AND n_filled = n_distinct AS is_unique
    FROM {table}
    """ for table in RECORD_TABLES)

UNMATCHED_REFERENCES_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS n_rows,
           count(*) - count({key}) AS n_null, count(found) AS n_matched,
           count({key}) FILTER (found IS NULL) AS n_unmatched,
           count(DISTINCT {key}) FILTER (found IS NULL) AS n_unmatched_values
    FROM {table} LEFT JOIN (SELECT DISTINCT {key} AS found FROM {referenced_table}) ON {key} = found
    """ for table, key, referenced_table in FOREIGN_KEYS)
