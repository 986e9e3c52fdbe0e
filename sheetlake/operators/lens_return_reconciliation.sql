-- Reported quarter- and year-to-date returns against compounded monthly ones.
WITH v AS (
    SELECT code, workbook, rdate, lens, mon, 'Portfolio_return' AS measure, p AS val FROM ({{return_entries}})
    UNION ALL
    SELECT code, workbook, rdate, lens, mon, 'Benchmark_return', b FROM ({{return_entries}})
),
r AS (
    SELECT *, CASE lens WHEN 'QTD' THEN (month(rdate) - 1) % 3 ELSE month(rdate) - 1 END AS back
    FROM v WHERE lens <> 'MTD' AND val IS NOT NULL
),
l AS (
    SELECT r.code, r.workbook, r.rdate, r.lens, r.measure, r.val, r.back,
           count(m.val) AS n, count(DISTINCT m.mon) AS months, (product(1 + m.val / 10000) - 1) * 10000 AS linked
    FROM r LEFT JOIN v m ON m.lens = 'MTD' AND m.val IS NOT NULL AND m.code = r.code AND m.workbook = r.workbook
                        AND m.measure = r.measure AND m.mon BETWEEN r.mon - r.back AND r.mon
    GROUP BY ALL
)
SELECT code AS Portfolio_Code, workbook, rdate AS Reporting_Date, lens AS time_lens, measure, val AS reported,
       CASE WHEN n = back + 1 AND months = back + 1 THEN linked END AS linked,
       CASE WHEN n = back + 1 AND months = back + 1 THEN val - linked END AS diff
FROM l
