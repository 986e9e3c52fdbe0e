-- Each holding's bucket in the nine breakdowns, per workbook and lens.
WITH h AS (
    SELECT DISTINCT source_path, sheet_index, row_num, Portfolio_Code, Reporting_Date, time_lens, CUSIP, dimension,
           trim(Filter_Level_2, ' ') AS bucket, Portfolio_weight
    FROM ({{curate_attribution}}) WHERE Level = 4 AND CUSIP IS NOT NULL AND time_lens IS NOT NULL
),
f AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY source_path, Portfolio_Code, Reporting_Date, time_lens, CUSIP, dimension ORDER BY sheet_index, row_num) = 1
)
SELECT source_path, Portfolio_Code, Reporting_Date, time_lens, CUSIP,
       max(bucket) FILTER (dimension = 'Classical GICS') AS gics_sector,
       max(bucket) FILTER (dimension = 'Total Exposure') AS total_exposure,
       max(bucket) FILTER (dimension = 'ESG Risk Score') AS esg_risk_score,
       max(bucket) FILTER (dimension = 'Controversy Sco') AS controversy,
       max(bucket) FILTER (dimension = 'CO2 Emissions') AS co2_emissions,
       max(bucket) FILTER (dimension = 'Waste Intensity') AS waste_intensity,
       max(bucket) FILTER (dimension = 'ESG Risk Moment') AS esg_risk_moment,
       max(bucket) FILTER (dimension LIKE '%Risk Indic') AS risk_indicator,
       max(bucket) FILTER (dimension = 'Water Intensity') AS water_intensity,
       CAST(count(*) AS INTEGER) AS breakdowns,
       max(Portfolio_weight) FILTER (dimension = 'Classical GICS') AS portfolio_weight
FROM f GROUP BY source_path, Portfolio_Code, Reporting_Date, time_lens, CUSIP
