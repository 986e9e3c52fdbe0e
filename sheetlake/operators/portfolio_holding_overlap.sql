-- Exact Jaccard overlap of holding sets for portfolio pairs sharing a CUSIP.
WITH h AS (SELECT DISTINCT Reporting_Date, Portfolio_Code, CUSIP FROM ({{gics_holdings}})),
n AS (SELECT Reporting_Date, Portfolio_Code, count(*) AS n FROM h GROUP BY ALL),
s AS (
    SELECT a.Reporting_Date, a.Portfolio_Code AS portfolio_a, b.Portfolio_Code AS portfolio_b, count(*) AS shared
    FROM h a JOIN h b ON a.Reporting_Date = b.Reporting_Date AND a.CUSIP = b.CUSIP AND a.Portfolio_Code < b.Portfolio_Code
    GROUP BY ALL
)
SELECT s.Reporting_Date, portfolio_a, portfolio_b, shared,
       CAST(shared AS DOUBLE) / (na.n + nb.n - shared) AS jaccard
FROM s
JOIN n na ON na.Reporting_Date = s.Reporting_Date AND na.Portfolio_Code = s.portfolio_a
JOIN n nb ON nb.Reporting_Date = s.Reporting_Date AND nb.Portfolio_Code = s.portfolio_b
