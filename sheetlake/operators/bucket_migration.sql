-- How holdings moved between the buckets of each breakdown from one report date to the next.
WITH body AS (
    SELECT DISTINCT source_path, sheet_index, row_num, Portfolio_Code, regexp_extract(source_path, '[^/]*$') AS workbook, dimension,
           Reporting_Date, CUSIP, trim(Filter_Level_2, ' ') AS bucket, Portfolio_weight
    FROM ({{curate_attribution}}) WHERE Level = 4 AND time_lens = 'MTD' AND CUSIP IS NOT NULL AND trim(Filter_Level_2, ' ') <> ''
),
latest AS (
    SELECT * FROM body
    QUALIFY source_path = max(source_path) OVER (PARTITION BY Portfolio_Code, workbook, Reporting_Date)
),
held AS (
    SELECT Portfolio_Code, workbook, dimension, Reporting_Date, CUSIP, arg_min(bucket, (sheet_index, row_num)) AS bucket, sum(Portfolio_weight) AS weight
    FROM latest GROUP BY ALL
),
dates AS (
    SELECT Portfolio_Code, workbook, dimension, Reporting_Date,
           lag(Reporting_Date) OVER (PARTITION BY Portfolio_Code, workbook, dimension ORDER BY Reporting_Date) AS prev_date
    FROM (SELECT DISTINCT Portfolio_Code, workbook, dimension, Reporting_Date FROM held)
),
before AS (SELECT d.*, CUSIP, bucket, weight FROM dates d JOIN held h ON (h.Portfolio_Code, h.workbook, h.dimension, h.Reporting_Date) = (d.Portfolio_Code, d.workbook, d.dimension, d.prev_date)),
now AS (SELECT d.*, CUSIP, bucket, weight FROM dates d JOIN held h USING (Portfolio_Code, workbook, dimension, Reporting_Date) WHERE prev_date IS NOT NULL)
SELECT Portfolio_Code, workbook, dimension, Reporting_Date, b.bucket AS from_bucket, n.bucket AS to_bucket, prev_date,
       count(*) AS securities, CAST(sum(b.weight) AS DECIMAL(38,10)) AS from_weight, CAST(sum(n.weight) AS DECIMAL(38,10)) AS to_weight
FROM before b FULL JOIN now n USING (Portfolio_Code, workbook, dimension, Reporting_Date, prev_date, CUSIP)
GROUP BY ALL
