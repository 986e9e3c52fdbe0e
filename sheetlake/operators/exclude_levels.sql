-- Body rows whose column E is an integral level other than 1 and 2.
SELECT source_path, sheet_index, row_num, CAST(level_d AS INTEGER) AS Level
FROM (
    SELECT source_path, sheet_index, row_num,
           CASE WHEN regexp_full_match(trim(cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(cells[5], ' ') AS DOUBLE) END AS level_d
    FROM sheet_rows WHERE row_num > 6
)
WHERE level_d = floor(level_d) AND abs(level_d) < 2147483648 AND level_d NOT IN (1, 2)
