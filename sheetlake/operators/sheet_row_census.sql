-- Per sheet: distinct physical rows, last row, body rows, header and code presence.
WITH r AS (SELECT *, max(row_num) OVER (PARTITION BY source_path, sheet_index) AS last_row FROM sheet_rows)
SELECT source_path, sheet_index, max(sheet_name) AS sheet_name,
       count(DISTINCT row_num) AS rows, max(row_num) AS last_row,
       count(DISTINCT CASE WHEN row_num >= 8 AND row_num <= last_row - 4 THEN row_num END) AS body_rows,
       coalesce(bool_or(row_num = 7 AND cells[4] = 'Filter Level 3'), false) AS has_header,
       coalesce(bool_or(row_num = 4 AND trim(cells[4], ' ') <> ''), false) AS has_code
FROM r GROUP BY source_path, sheet_index
