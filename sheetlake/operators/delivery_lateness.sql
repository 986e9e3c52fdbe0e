-- First landing per channel and report month, and days after the month's last day.
WITH r AS (
    SELECT nullif(regexp_extract(path, '^(.*?/b[0-9]{2})(/|$)', 1), '') AS channel,
           CAST(substr(name, 7, 4) AS INTEGER) AS year, CAST(substr(name, 4, 2) AS INTEGER) AS month, path, modified
    FROM landed_files
    WHERE zone IN ('Input', 'Input/corrections') AND regexp_full_match(name, '[0-9]{2}_[0-9]{2}_[0-9]{4}\.zip')
),
a AS (SELECT channel, year, month, min(modified) AS first_landed, count(DISTINCT path) AS landings FROM r GROUP BY ALL),
d AS (
    SELECT *, CASE WHEN month BETWEEN 1 AND 12
                   THEN CAST(date_diff('day', last_day(make_date(year, month, 1)), CAST(first_landed AS DATE)) AS INTEGER) END AS days_late
    FROM a
)
SELECT channel, year, month, first_landed, days_late, days_late > 14 AS late, landings FROM d
