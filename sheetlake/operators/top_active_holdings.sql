-- Ten GICS holdings with the largest active return contribution per portfolio, date and lens.
WITH c AS (
    SELECT DISTINCT source_path, sheet_index, row_num, Portfolio_Code, Reporting_Date, time_lens, CUSIP, Filter_Level_3,
           Active_returncontribution
    FROM ({{curate_attribution}})
    WHERE Level = 4 AND dimension = 'Classical GICS' AND Active_returncontribution IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY Portfolio_Code, Reporting_Date, time_lens
                                 ORDER BY Active_returncontribution DESC, CUSIP ASC NULLS LAST, source_path, row_num) AS rnk
    FROM c
)
SELECT Portfolio_Code, Reporting_Date, time_lens, CAST(rnk AS INTEGER) AS rank, CUSIP, Filter_Level_3, Active_returncontribution
FROM r WHERE rnk <= 10
