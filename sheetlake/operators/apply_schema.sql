-- Cells named by position, Level and measures typed.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(cells[5], ' ') AS DOUBLE) END AS level_d,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN range(7, 18)]] AS m
    FROM sheet_rows
)
SELECT source_path, sheet_index, row_num,
       cells[1] AS Description, cells[2] AS Filter_Level_1, cells[3] AS Filter_Level_2, cells[4] AS Filter_Level_3,
       CASE WHEN level_d = floor(level_d) AND abs(level_d) < 2147483648 THEN CAST(level_d AS INTEGER) END AS Level,
       cells[6] AS CUSIP, m[1] AS Portfolio_weight, m[3] AS Active_weight, m[6] AS Active_return, m[11] AS Security_Selection
FROM t
