-- Rows before each sheet's four-row footer, counted on physical row numbers.
SELECT source_path, sheet_index, row_num, cells
FROM (SELECT *, max(row_num) OVER (PARTITION BY source_path, sheet_index) AS last_row FROM sheet_rows)
WHERE row_num <= last_row - 4
