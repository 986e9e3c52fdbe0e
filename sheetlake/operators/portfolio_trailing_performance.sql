-- Twelve-month compounded returns and tracking error at each report date.
WITH e AS (SELECT * FROM ({{return_entries}}) WHERE lens = 'MTD'),
w AS (
    SELECT a.code, a.workbook, a.rdate, count(x.code) AS months,
           (product(1 + x.p / 10000) - 1) * 10000 AS p, (product(1 + x.b / 10000) - 1) * 10000 AS b,
           stddev_samp(x.p - x.b) * sqrt(12) AS te
    FROM e a LEFT JOIN e x ON x.code = a.code AND x.workbook = a.workbook AND x.rdate <= a.rdate AND x.mon > a.mon - 12
                          AND x.p IS NOT NULL AND x.b IS NOT NULL
    GROUP BY a.code, a.workbook, a.rdate
)
SELECT code AS Portfolio_Code, workbook, rdate AS Reporting_Date, months,
       CASE WHEN months > 0 THEN p END AS portfolio_return, CASE WHEN months > 0 THEN b END AS benchmark_return,
       CASE WHEN months > 0 THEN p - b END AS active_return, te AS tracking_error
FROM w
