-- In J-Q, text starting with '-' becomes '0.00'.
SELECT source_path, sheet_index, row_num,
       list_transform(cells, lambda x, i: CASE WHEN i BETWEEN 10 AND 17 AND starts_with(x, '-') THEN '0.00' ELSE x END) AS cells
FROM sheet_rows
