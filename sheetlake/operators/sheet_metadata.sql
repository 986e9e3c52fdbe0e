-- One row per sheet with its code (D4) and reporting date (E4).
SELECT source_path, sheet_index, sheet_name, code AS portfolio_code, date_text, rdate AS reporting_date
FROM ({{sheet_info}})
