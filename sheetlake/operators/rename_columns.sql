-- Resolved header names mapped to curated column names.
WITH h AS ({{resolve_headers}})
SELECT source_path, sheet_index, position, name,
       CASE name WHEN 'Filter Level 1' THEN 'Filter_Level_1' WHEN 'Filter Level 2' THEN 'Filter_Level_2'
                 WHEN 'Filter Level 3' THEN 'Filter_Level_3' WHEN 'Portfolio' THEN 'Portfolio_weight'
                 WHEN 'Benchmark' THEN 'Benchmark_weight' WHEN 'Active' THEN 'Active_weight'
                 WHEN 'Portfolio (bp)' THEN 'Portfolio_return' WHEN 'Benchmark (bp)' THEN 'Benchmark_return'
                 WHEN 'Active (bp)' THEN 'Active_return' WHEN 'Portfolio (bp).1' THEN 'Portfolio_returncontribution'
                 WHEN 'Benchmark (bp).1' THEN 'Benchmark_returncontribution' WHEN 'Active (bp).1' THEN 'Active_returncontribution'
                 WHEN 'Sector Allocation (bp)' THEN 'Sector_Allocation' WHEN 'Security Selection (bp)' THEN 'Security_Selection'
                 WHEN 'Portfolio_from_file' THEN 'Portfolio' ELSE name END AS new_name
FROM h
