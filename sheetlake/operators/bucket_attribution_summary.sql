-- Level-3 bucket sums per portfolio, date, lens, dimension and bucket.
SELECT Portfolio_Code, Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2,
       CAST(sum(Active_weight) AS DECIMAL(38,10)) AS active_weight,
       CAST(sum(Sector_Allocation) AS DECIMAL(38,10)) AS sector_allocation,
       CAST(sum(Security_Selection) AS DECIMAL(38,10)) AS security_selection,
       count(*) AS rows
FROM ({{curate_attribution}})
WHERE Level = 3 AND Filter_Level_2 IS NOT NULL
GROUP BY Portfolio_Code, Reporting_Date, time_lens, dimension, Filter_Level_1, Filter_Level_2
