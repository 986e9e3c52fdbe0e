-- Curation with the legacy alternative rules: text level test without
-- footer trim, dash-to-zero on bp measures, digit-anywhere lens, value rewrites.
WITH s AS ({{sheet_info}}),
r AS (
    SELECT r.source_path, r.sheet_index, r.sheet_name, r.row_num, r.cells, s.code, s.rdate,
           CASE WHEN contains(r.sheet_name, '1') THEN 'QTD' WHEN contains(r.sheet_name, '2') THEN 'YTD' ELSE 'MTD' END AS lens,
           coalesce(nullif(r.cells[2], ''), r.cells[3]) AS key_x
    FROM sheet_rows r JOIN s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE s.known_sheet AND s.code IS NOT NULL AND s.rdate IS NOT NULL AND r.row_num > 4
      AND (contains(r.cells[5], 'Level') OR (contains(r.cells[5], '3') AND NOT ends_with(r.cells[5], '0')))
)
SELECT source_path, sheet_index, row_num,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(cells[2], 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g') AS Filter_Level_1,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(cells[3], 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g') AS Filter_Level_2,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(cells[4], 'Portfolio Short Name', 'Portfolio Code'), 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g') AS Filter_Level_3,
       trim(replace(cells[5], 'Date', 'Reporting Date'), ' ') AS Level,
       CASE WHEN regexp_full_match(replace(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(cells[9], 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g'), ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(cells[9], 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g'), ' '), ',', '') AS DECIMAL(28,10)) END AS Active_weight,
       CASE WHEN regexp_full_match(replace(trim(regexp_replace(CASE WHEN starts_with(cells[12], '-') THEN '0.00' ELSE cells[12] END, 'Active', 'Active_return', 'g'), ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(regexp_replace(CASE WHEN starts_with(cells[12], '-') THEN '0.00' ELSE cells[12] END, 'Active', 'Active_return', 'g'), ' '), ',', '') AS DECIMAL(28,10)) END AS Active_return,
       lens AS time_lens,
       CASE WHEN key_x IS NOT NULL AND key_x <> ''
            THEN concat_ws('_', code, upper(strftime(rdate, '%d-%b-%Y')), lens, coalesce(cells[2], ''), cells[3]) END AS Unique_id
FROM r
