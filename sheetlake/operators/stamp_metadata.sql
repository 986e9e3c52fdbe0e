-- Each row with its sheet's code, reporting date and date parts.
SELECT r.source_path, r.sheet_index, r.row_num, s.code AS Portfolio_Code, s.rdate AS Reporting_Date,
       strftime(s.rdate, '%Y') AS Year, upper(strftime(s.rdate, '%b')) AS Month, strftime(s.rdate, '%d') AS Day
FROM sheet_rows r JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
