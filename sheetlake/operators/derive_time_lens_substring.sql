-- Lens by any digit in the sheet name: '1' QTD, else '2' YTD, else MTD.
SELECT DISTINCT source_path, sheet_index, sheet_name,
       CASE WHEN contains(sheet_name, '1') THEN 'QTD' WHEN contains(sheet_name, '2') THEN 'YTD' ELSE 'MTD' END AS time_lens
FROM sheet_rows
