"""DuckDB SQL equivalent of the order-coverage stream's final table."""

ORDER_COVERAGE_SQL = """
SELECT inspectionnumber, coalesce(i.n, 0) AS n_inspection_rows, coalesce(o.n, 0) AS n_orders,
       CASE WHEN i.n IS NULL THEN 'no_inspection'
            WHEN o.n IS NULL THEN 'no_orders'
            ELSE 'matched' END AS coverage
FROM (SELECT inspectionnumber, count(*) AS n FROM inspections GROUP BY 1) AS i
FULL JOIN (SELECT inspectionnumber, count(*) AS n FROM inspection_orders GROUP BY 1) AS o
     USING (inspectionnumber)
WHERE inspectionnumber IS NOT NULL
"""
