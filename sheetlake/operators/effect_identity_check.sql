-- Kept rows whose allocation and selection effects do not add up to the active contribution.
WITH k AS ({{kept_body_rows}}),
t AS (
    SELECT source_path, sheet_index, row_num, code, rdate,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN [15, 16, 17]]] AS m
    FROM k
)
SELECT DISTINCT source_path, sheet_index, row_num, code AS Portfolio_Code, rdate AS Reporting_Date,
       CAST(m[2] + m[3] - m[1] AS DECIMAL(38,10)) AS gap
FROM t
WHERE abs(m[2] + m[3] - m[1]) > 0.0001
