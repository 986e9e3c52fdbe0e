-- Curated attribution rows, stated in plain SQL (DuckDB dialect) over the
-- sheet_rows table: an independent statement of what curate_attribution
-- returns. Arrays are 1-based here: cells[1] is column A.
WITH kept AS ({{kept_body_rows}}),
typed AS (
    SELECT *,
           regexp_extract(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', 1) AS suffix,
           coalesce(nullif(cells[2], ''), cells[3]) AS key_x,
           [CASE WHEN t IS NULL OR NOT regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                 WHEN TRY_CAST(t AS DOUBLE) < -1 OR TRY_CAST(t AS DOUBLE) > 1000000 THEN CAST(0 AS DECIMAL(28,10))
                 ELSE TRY_CAST(t AS DECIMAL(28,10)) END
            FOR t IN [replace(trim(cells[i], ' '), ',', '') FOR i IN range(7, 18)]] AS m
    FROM kept
),
lensed AS (
    SELECT *, CASE WHEN suffix = '' THEN 'MTD' WHEN suffix = '1' THEN 'QTD' WHEN suffix = '2' THEN 'YTD' END AS lens,
           trim(regexp_replace(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', ''), ' ') AS base_name
    FROM typed
)
SELECT source_path, sheet_index, sheet_name, row_num,
       cells[1] AS Description, cells[2] AS Filter_Level_1, cells[3] AS Filter_Level_2,
       cells[4] AS Filter_Level_3, lvl AS Level, cells[6] AS CUSIP,
       m[1] AS Portfolio_weight, m[2] AS Benchmark_weight, m[3] AS Active_weight,
       m[4] AS Portfolio_return, m[5] AS Benchmark_return, m[6] AS Active_return,
       m[7] AS Portfolio_returncontribution, m[8] AS Benchmark_returncontribution,
       m[9] AS Active_returncontribution, m[10] AS Sector_Allocation, m[11] AS Security_Selection,
       lens AS time_lens,
       CASE WHEN key_x IS NOT NULL AND key_x <> ''
                 AND lens IS NOT NULL
            THEN concat_ws('_', code, upper(strftime(rdate, '%d-%b-%Y')), lens, coalesce(cells[2], ''), cells[3]) END AS Unique_id,
       code AS Portfolio_Code,
       strftime(rdate, '%Y') AS Year, upper(strftime(rdate, '%b')) AS Month, strftime(rdate, '%d') AS Day,
       rdate AS Reporting_Date,
       CASE WHEN starts_with(base_name, 'ESG Active-') THEN trim(substr(base_name, 12), ' ') ELSE base_name END AS dimension
FROM lensed
