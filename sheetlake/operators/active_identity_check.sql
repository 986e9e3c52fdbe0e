-- Kept rows where Active differs from Portfolio minus Benchmark by more than 0.0001.
WITH k AS ({{kept_body_rows}}),
t AS (
    SELECT source_path, sheet_index, row_num,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN range(7, 13)]] AS m
    FROM k
),
f AS (
    SELECT *, coalesce(abs(m[3] - (m[1] - m[2])) > 0.0001, false) AS w,
              coalesce(abs(m[6] - (m[4] - m[5])) > 0.0001, false) AS r
    FROM t
)
SELECT DISTINCT source_path, sheet_index, row_num,
       CASE WHEN w AND r THEN 'both' WHEN w THEN 'weight' ELSE 'return' END AS which
FROM f WHERE w OR r
