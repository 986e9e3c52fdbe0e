-- Landed ZIPs in input zones that the ledger has not recorded, with their age on 2024-01-01.
WITH r AS (
    SELECT path, arg_max(name, modified) AS name, max(modified) AS modified
    FROM landed_files WHERE zone IN ('Input', 'Input/corrections') AND ends_with(name, '.zip')
    GROUP BY path
)
SELECT path, name, modified, CAST(trunc(date_diff('microsecond', CAST(modified AS TIMESTAMP), TIMESTAMP '2024-01-01') / 86400000000.0) AS INTEGER) AS age_days
FROM r WHERE path NOT IN (SELECT path FROM ledger)
