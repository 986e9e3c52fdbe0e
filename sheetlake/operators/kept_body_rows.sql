-- Rows that curation keeps, as text cells, with their sheet's code and date.
SELECT source_path, sheet_index, sheet_name, row_num, cells, code, rdate, CAST(level_d AS INTEGER) AS lvl
FROM (
    SELECT r.source_path, r.sheet_index, r.sheet_name, r.row_num, r.cells, s.code, s.rdate, s.last_row,
           CASE WHEN regexp_full_match(trim(r.cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(r.cells[5], ' ') AS DOUBLE) END AS level_d
    FROM sheet_rows r
    JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE s.known_sheet AND s.code IS NOT NULL AND s.rdate IS NOT NULL
)
WHERE row_num > 6 AND row_num <= last_row - 4
  AND level_d = floor(level_d) AND abs(level_d) < 2147483648 AND level_d NOT IN (1, 2)
