-- Portfolio pairs whose holding sets overlap by at least 0.3.
SELECT Reporting_Date, portfolio_a, portfolio_b, jaccard AS jaccard_estimate
FROM ({{portfolio_holding_overlap}}) WHERE jaccard >= 0.3
