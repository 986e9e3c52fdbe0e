-- Expected delivery file name per request (year and month default to the as-of date's).
SELECT request_id, y AS year, m AS month,
       CASE WHEN m BETWEEN 1 AND 12 AND y IS NOT NULL
            THEN CASE WHEN m = 2 THEN '28' ELSE '30' END || '_' || lpad(CAST(m AS VARCHAR), 2, '0') || '_'
                 || lpad(CAST(y AS VARCHAR), 4, '0') || '.zip' END AS name
FROM (SELECT request_id, coalesce(year, year(as_of)) AS y, coalesce(month, month(as_of)) AS m FROM period_requests)
