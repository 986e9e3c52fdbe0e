-- The level-1 Total row of every usable sheet, typed like curated rows.
WITH s AS ({{sheet_info}}),
r AS (
    SELECT r.*, s.code, s.rdate, s.last_row,
           CASE WHEN regexp_full_match(trim(r.cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(r.cells[5], ' ') AS DOUBLE) END AS level_d
    FROM sheet_rows r JOIN s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE s.known_sheet AND s.code IS NOT NULL AND s.rdate IS NOT NULL
),
k AS (
    SELECT *,
           regexp_extract(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', 1) AS suffix,
           trim(regexp_replace(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', ''), ' ') AS base_name,
           [CASE WHEN t IS NULL OR NOT regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                 WHEN TRY_CAST(t AS DOUBLE) < -1 OR TRY_CAST(t AS DOUBLE) > 1000000 THEN CAST(0 AS DECIMAL(28,10))
                 ELSE TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN range(7, 13)]] AS m
    FROM r
    WHERE row_num > 6 AND row_num <= last_row - 4 AND level_d = 1
)
SELECT code AS Portfolio_Code, rdate AS Reporting_Date,
       CASE WHEN suffix = '' THEN 'MTD' WHEN suffix = '1' THEN 'QTD' WHEN suffix = '2' THEN 'YTD' END AS time_lens,
       CASE WHEN starts_with(base_name, 'ESG Active-') THEN trim(substr(base_name, 12), ' ') ELSE base_name END AS dimension,
       source_path, sheet_index, row_num,
       m[1] AS Portfolio_weight, m[2] AS Benchmark_weight, m[3] AS Active_weight,
       m[4] AS Portfolio_return, m[5] AS Benchmark_return, m[6] AS Active_return
FROM k
