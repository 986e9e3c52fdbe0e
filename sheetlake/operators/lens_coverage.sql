-- Curated rows and workbooks per portfolio, date, dimension and lens.
SELECT Portfolio_Code, Reporting_Date, dimension, time_lens, count(*) AS rows, count(DISTINCT source_path) AS workbooks
FROM ({{curate_attribution}})
WHERE time_lens IS NOT NULL
GROUP BY Portfolio_Code, Reporting_Date, dimension, time_lens
