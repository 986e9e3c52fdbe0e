-- Holdings with the latest names of their portfolio and security.
WITH facts AS (
    SELECT DISTINCT source_path, sheet_index, row_num, Portfolio_Code, CUSIP, Filter_Level_3, Reporting_Date, time_lens, dimension,
           Filter_Level_2, Portfolio_weight, Active_weight, Active_returncontribution
    FROM ({{curate_attribution}}) WHERE Level = 4
),
portfolios AS (
    SELECT s.code, r.cells[3] AS portfolio_name
    FROM sheet_rows r JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE r.row_num = 4 AND s.known_sheet AND s.rdate IS NOT NULL AND trim(r.cells[3], ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY s.code ORDER BY s.rdate DESC, r.cells[3]) = 1
),
securities AS (
    SELECT CUSIP, Filter_Level_3 AS security_name FROM facts WHERE CUSIP IS NOT NULL AND trim(Filter_Level_3, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY CUSIP ORDER BY Reporting_Date DESC, Filter_Level_3) = 1
)
SELECT source_path, sheet_index, row_num, Portfolio_Code, portfolio_name, f.CUSIP, security_name, Reporting_Date, time_lens, dimension,
       Filter_Level_2, Portfolio_weight, Active_weight, Active_returncontribution
FROM facts f LEFT JOIN portfolios p ON p.code = f.Portfolio_Code LEFT JOIN securities s ON s.CUSIP = f.CUSIP
