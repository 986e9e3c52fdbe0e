-- Unbroken runs of a portfolio's own report dates on which it holds a security.
WITH held AS (
    SELECT Portfolio_Code, CUSIP, Reporting_Date, CAST(sum(Portfolio_weight) AS DECIMAL(38,10)) AS weight
    FROM ({{gics_holdings}}) GROUP BY ALL
),
dates AS (SELECT DISTINCT Portfolio_Code, Reporting_Date FROM held),
marked AS (
    SELECT h.*, (SELECT max(d.Reporting_Date) FROM dates d WHERE d.Portfolio_Code = h.Portfolio_Code AND d.Reporting_Date < h.Reporting_Date) AS date_before,
           lag(h.Reporting_Date) OVER (PARTITION BY h.Portfolio_Code, CUSIP ORDER BY h.Reporting_Date) AS held_before
    FROM held h
),
runs AS (
    SELECT *, sum(CASE WHEN held_before IS NOT DISTINCT FROM date_before AND held_before IS NOT NULL THEN 0 ELSE 1 END)
              OVER (PARTITION BY Portfolio_Code, CUSIP ORDER BY Reporting_Date) AS run
    FROM marked
)
SELECT r.Portfolio_Code, CUSIP, min(r.Reporting_Date) AS first_date, max(r.Reporting_Date) AS last_date, count(*) AS dates,
       arg_min_null(weight, r.Reporting_Date) AS first_weight, arg_max_null(weight, r.Reporting_Date) AS last_weight,
       max(r.Reporting_Date) = (SELECT max(d.Reporting_Date) FROM dates d WHERE d.Portfolio_Code = r.Portfolio_Code) AS still_held
FROM runs r GROUP BY r.Portfolio_Code, CUSIP, run
