"""DuckDB SQL queries for the licence reports."""

_PROVINCE = "right(left(locationoftheelevatingdevice, -3), 2)"

_NON_NULL_COUNTS = """
    count(licenseexpirydate) AS n_expiry,
    count(licenseholderaddress) AS n_holder_address,
    count(billingaddress) AS n_billing_address
"""

_DATED_LICENCES = """
SELECT *,
       CASE WHEN regexp_full_match(licenseexpirydate, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
            THEN try_strptime(licenseexpirydate, '%d-%b-%y')::DATE END AS expiry_date
FROM licences
"""

ACTIVE_LICENCES_SQL = f"""
SELECT *, {_PROVINCE} AS province, right(locationoftheelevatingdevice, 2) AS country
FROM licences
WHERE licensestatus = 'ACTIVE'
"""

LICENCE_PROVINCE_PROFILE_SQL = f"""
SELECT {_PROVINCE} AS province, count(*) AS n_licences, count(licensestatus) AS n_status,
       {_NON_NULL_COUNTS}
FROM licences
WHERE locationoftheelevatingdevice IS NOT NULL
GROUP BY 1
"""

LICENCE_STATUS_PROFILE_SQL = f"""
SELECT licensestatus, count(*) AS n_licences, count(locationoftheelevatingdevice) AS n_location,
       {_NON_NULL_COUNTS}
FROM licences
WHERE licensestatus IS NOT NULL
GROUP BY 1
"""

LICENCE_EXPIRY_DATES_SQL = f"""
SELECT elevatingdevicesnumber,
       CASE WHEN expiry_date IS NOT NULL THEN 'ok'
            WHEN licenseexpirydate IS NULL THEN 'missing'
            WHEN licenseexpirydate = '0' THEN 'placeholder'
            ELSE 'unreadable' END AS parse_status,
       expiry_date,
       year(expiry_date)::INT AS expiry_year,
       monthname(expiry_date) AS month_name,
       (month(expiry_date) - 1)::INT AS month_ordinal,
       strftime(expiry_date, '%B-%Y') AS month_label
FROM ({_DATED_LICENCES})
"""

LICENCE_EXPIRY_BY_MONTH_SQL = f"""
SELECT m::INT AS expiry_month, monthname(make_date(2000, m, 1)) AS month_name,
       count(expiry_date) AS n_licences
FROM range(1, 13) AS months(m)
LEFT JOIN ({_DATED_LICENCES}) ON month(expiry_date) = m AND licensestatus = 'ACTIVE'
GROUP BY m
"""

LICENCE_EXPIRY_REPORT_SQL = f"""
WITH dated AS ({_DATED_LICENCES}),
scoped AS (
    SELECT 'all' AS licence_scope, expiry_date FROM dated
    UNION ALL
    SELECT 'active', expiry_date FROM dated WHERE licensestatus = 'ACTIVE'
)
SELECT licence_scope, year(expiry_date)::INT AS expiry_year,
       month(expiry_date)::INT AS expiry_month, count(*) AS n_licences,
       strftime(expiry_date, '%B-%Y') AS month_label
FROM scoped
WHERE expiry_date IS NOT NULL
GROUP BY 1, 2, 3, 5
HAVING count(*) > 5
"""
