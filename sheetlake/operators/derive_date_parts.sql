-- One row per sheet: E4's text, the date it names and the date's parts.
SELECT source_path, sheet_index, date_text, rdate AS Reporting_Date,
       strftime(rdate, '%Y') AS Year, upper(strftime(rdate, '%b')) AS Month, strftime(rdate, '%d') AS Day
FROM ({{sheet_info}})
