-- Per portfolio, date and measure: kept values zeroed, unreadable or missing.
WITH k AS ({{kept_body_rows}}),
m AS (
    SELECT code AS Portfolio_Code, rdate AS Reporting_Date,
           unnest(['Portfolio_weight', 'Benchmark_weight', 'Active_weight', 'Portfolio_return', 'Benchmark_return',
                   'Active_return', 'Portfolio_returncontribution', 'Benchmark_returncontribution',
                   'Active_returncontribution', 'Sector_Allocation', 'Security_Selection']) AS measure,
           unnest([cells[i] FOR i IN range(7, 18)]) AS text
    FROM k
),
d AS (
    SELECT *, CASE WHEN regexp_full_match(replace(trim(text, ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(replace(trim(text, ' '), ',', '') AS DOUBLE) END AS v
    FROM m
)
SELECT Portfolio_Code, Reporting_Date, measure, count(*) AS total,
       count(*) FILTER (WHERE v < -1 OR v > 1000000) AS zeroed,
       count(*) FILTER (WHERE text IS NOT NULL AND v IS NULL) AS unreadable,
       count(*) FILTER (WHERE text IS NULL) AS nulls
FROM d GROUP BY Portfolio_Code, Reporting_Date, measure
