-- Distinct level-4 GICS month-to-date holding rows with a CUSIP.
SELECT DISTINCT source_path, sheet_index, row_num, CUSIP, Reporting_Date, Portfolio_Code, Portfolio_weight
FROM ({{curate_attribution}})
WHERE Level = 4 AND CUSIP IS NOT NULL AND dimension = 'Classical GICS' AND time_lens = 'MTD'
