-- Measures typed; only values above 1,000,000 (read as double) become 0.
WITH t AS (
    SELECT source_path, sheet_index, row_num,
           [CASE WHEN t IS NULL OR NOT regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                 WHEN TRY_CAST(t AS DOUBLE) > 1000000 THEN CAST(0 AS DECIMAL(28,10))
                 ELSE TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN range(7, 18)]] AS m
    FROM sheet_rows
)
SELECT source_path, sheet_index, row_num, m[3] AS Active_weight, m[6] AS Active_return, m[9] AS Active_returncontribution
FROM t
