-- Ordered regular-expression rewrites of cell values with the column map.
SELECT source_path, sheet_index, row_num,
       list_transform(cells, lambda x, i:
           CASE WHEN i IN (2, 3, 4, 7, 8, 9) THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(x, 'Filter Level 1', 'Filter_Level_1', 'g'), 'Filter Level 2', 'Filter_Level_2', 'g'), 'Filter Level 3', 'Filter_Level_3', 'g'), 'Portfolio', 'Portfolio_weight', 'g'), 'Benchmark', 'Benchmark_weight', 'g'), 'Active', 'Active_weight', 'g'), 'Portfolio (bp)', 'Portfolio_return', 'g'), 'Benchmark (bp)', 'Benchmark_return', 'g'), 'Active (bp)', 'Active_return', 'g'), 'Portfolio (bp).1', 'Portfolio_returncontribution', 'g'), 'Benchmark (bp).1', 'Benchmark_returncontribution', 'g'), 'Active (bp).1', 'Active_returncontribution', 'g'), 'Sector Allocation (bp)', 'Sector_Allocation', 'g'), 'Security Selection (bp)', 'Security_Selection', 'g'), 'Portfolio_from_file', 'Portfolio', 'g')
                    WHEN i = 10 THEN regexp_replace(x, 'Portfolio', 'Portfolio_return', 'g')
                    WHEN i = 11 THEN regexp_replace(x, 'Benchmark', 'Benchmark_return', 'g')
                    WHEN i = 12 THEN regexp_replace(x, 'Active', 'Active_return', 'g')
                    WHEN i = 13 THEN regexp_replace(x, 'Portfolio', 'Portfolio_returncontribution', 'g')
                    WHEN i = 14 THEN regexp_replace(x, 'Benchmark', 'Benchmark_returncontribution', 'g')
                    WHEN i = 15 THEN regexp_replace(x, 'Active', 'Active_returncontribution', 'g')
                    WHEN i = 16 THEN regexp_replace(x, 'Sector Allocation', 'Sector_Allocation', 'g')
                    WHEN i = 17 THEN regexp_replace(x, 'Security Selection', 'Security_Selection', 'g')
                ELSE x END) AS cells
FROM sheet_rows
