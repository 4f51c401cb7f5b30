"""The register and address reports in DuckDB SQL."""

_TOKEN = r"'[^\t-\r\x{85}\p{Z}]+'"

_LICENSED_INSTALLATIONS = """
SELECT * FROM installations JOIN licences USING (elevatingdevicesnumber)
WHERE licensestatus = 'ACTIVE'
"""

ADDRESS_MISMATCHES_SQL = f"""
SELECT elevatingdevicesnumber, locationoftheelevatingdevice, locationofdevice, owneraddress,
       licenseholderaddress, billingaddress
FROM ({_LICENSED_INSTALLATIONS})
WHERE (locationoftheelevatingdevice = locationofdevice) IS NOT TRUE
"""

ADDRESS_MISMATCH_RATE_SQL = f"""
SELECT (SELECT count(*) FROM ({_LICENSED_INSTALLATIONS})) AS n_pairs,
       count(*) AS n_mismatches,
       count(*) - count(locationoftheelevatingdevice || locationofdevice) AS n_missing,
       100 * count(*) / nullif((SELECT count(*) FROM ({_LICENSED_INSTALLATIONS})), 0) AS mismatch_percent
FROM ({ADDRESS_MISMATCHES_SQL})
"""

STREET_NUMBER_CONFLICTS_SQL = f"""
SELECT elevatingdevicesnumber, locationoftheelevatingdevice, locationofdevice,
       nullif(regexp_extract(locationoftheelevatingdevice, {_TOKEN}), '') AS licence_street_number,
       nullif(regexp_extract(locationofdevice, {_TOKEN}), '') AS installed_street_number
FROM ({ADDRESS_MISMATCHES_SQL})
WHERE (licence_street_number = installed_street_number) IS NOT TRUE
"""

_RECONCILED = f"""
SELECT * FROM ({_LICENSED_INSTALLATIONS})
WHERE elevatingdevicesnumber NOT IN (
    SELECT elevatingdevicesnumber FROM ({STREET_NUMBER_CONFLICTS_SQL})
)
"""

DEVICE_REGISTER_SQL = f"""
SELECT * FROM ({_RECONCILED})
WHERE devicestatus = 'Active'
  AND devicetype IN ('Passenger Elevator', 'Freight Elevator', 'LULA Elevator')
"""

INSTALLATION_STATUS_TYPE_PROFILE_SQL = f"""
WITH reconciled AS ({_RECONCILED}),
categorised AS (
    SELECT 'devicestatus' AS column_name, devicestatus AS category, * FROM reconciled
    UNION ALL
    SELECT 'devicetype', devicetype, * FROM reconciled WHERE devicestatus = 'Active'
)
SELECT column_name, category, count(*) AS n_rows, count(owneraddress) AS n_owner_address,
       count(licenseexpirydate) AS n_expiry
FROM categorised
WHERE category IS NOT NULL
GROUP BY 1, 2
"""

LICENCE_INSTALLATION_MATCH_COUNTS_SQL = f"""
WITH active AS (SELECT * FROM licences WHERE licensestatus = 'ACTIVE')
SELECT (SELECT count(*) FROM active) AS n_active_licences,
       (SELECT count(*) FROM installations) AS n_installations,
       count(*) AS n_merged_rows,
       count(DISTINCT elevatingdevicesnumber) AS n_matched_licences,
       (SELECT count(*) FROM active ANTI JOIN installations USING (elevatingdevicesnumber))
           AS n_unmatched_licences,
       (SELECT count(*) FROM installations ANTI JOIN active USING (elevatingdevicesnumber))
           AS n_unmatched_installations
FROM ({_LICENSED_INSTALLATIONS})
"""
