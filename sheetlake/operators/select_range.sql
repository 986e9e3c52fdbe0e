-- Cells A1:Q258: rows 1-258, columns A-Q padded with NULL; rows left empty are dropped.
SELECT source_path, sheet_index, sheet_name, row_num, c AS cells
FROM (SELECT *, [cells[i] FOR i IN range(1, 18)] AS c FROM sheet_rows WHERE row_num BETWEEN 1 AND 258)
WHERE list_aggregate(c, 'count') > 0
