-- The umbrella portfolio's level-3 buckets summed over its sleeves (rows counted once).
WITH c AS (
    SELECT DISTINCT source_path, sheet_index, row_num, Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2,
           Portfolio_weight, Benchmark_weight, Active_returncontribution
    FROM ({{curate_attribution}})
    WHERE Portfolio_Code = 'UQ7001' AND Level = 3
)
SELECT Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2,
       count(DISTINCT source_path) AS sleeves,
       CAST(sum(Portfolio_weight) AS DECIMAL(38,10)) AS portfolio_weight,
       CAST(sum(Benchmark_weight) AS DECIMAL(38,10)) AS benchmark_weight,
       CAST(sum(Active_returncontribution) AS DECIMAL(38,10)) AS active_contribution
FROM c GROUP BY Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2
