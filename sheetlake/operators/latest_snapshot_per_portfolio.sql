-- Curated rows of the greatest delivery per portfolio, date and workbook file name.
WITH c AS (
    SELECT source_path, sheet_index, row_num, Portfolio_Code, Reporting_Date,
           split_part(source_path, '!/', 1) AS delivery, regexp_extract(source_path, '[^/]*$') AS workbook
    FROM ({{curate_attribution}})
)
SELECT source_path, sheet_index, row_num, Portfolio_Code, Reporting_Date
FROM c
WHERE delivery = (SELECT max(d.delivery) FROM c d WHERE d.Portfolio_Code = c.Portfolio_Code
                  AND d.Reporting_Date = c.Reporting_Date AND d.workbook = c.workbook)
