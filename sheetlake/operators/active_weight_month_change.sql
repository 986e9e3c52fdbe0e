-- Change of each bucket's summed active weight since the bucket's previous report date.
WITH s AS ({{bucket_attribution_summary}})
SELECT Portfolio_Code, Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2,
       lag(Reporting_Date) OVER w AS prev_date,
       lag(active_weight) OVER w AS prev_active_weight,
       CAST(active_weight - lag(active_weight) OVER w AS DECIMAL(38,10)) AS change
FROM s
WINDOW w AS (PARTITION BY Portfolio_Code, time_lens, dimension, Filter_Level_1, Filter_Level_2 ORDER BY Reporting_Date)
