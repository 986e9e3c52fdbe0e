-- Per CUSIP and date: portfolios holding it and their total weight.
SELECT CUSIP, Reporting_Date, count(DISTINCT Portfolio_Code) AS portfolios,
       CAST(sum(Portfolio_weight) AS DECIMAL(38,10)) AS total_weight
FROM ({{gics_holdings}})
GROUP BY CUSIP, Reporting_Date
