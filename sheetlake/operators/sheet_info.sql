-- One row per sheet: last physical row, code (D4), date (E4) and whether
-- curation accepts the sheet. DuckDB dialect; cells[1] is column A.
SELECT source_path, sheet_index,
       max(sheet_name) AS sheet_name,
       max(row_num) AS last_row,
       nullif(upper(trim(max(CASE WHEN row_num = 4 THEN cells[4] END), ' ')), '') AS code,
       max(CASE WHEN row_num = 4 THEN cells[5] END) AS date_text,
       CASE WHEN regexp_full_match(upper(trim(max(CASE WHEN row_num = 4 THEN cells[5] END), ' ')), '[0-9]{1,2}-[A-Z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(upper(trim(max(CASE WHEN row_num = 4 THEN cells[5] END), ' ')), '%d-%b-%Y') AS DATE) END AS rdate,
       coalesce(regexp_full_match(trim(max(sheet_name), E' \t\r\n'),
           'ESG Active-(Classical GICS|Total Exposure|ESG Risk Score|Controversy Sco|CO2 Emissions|Waste Intensity|ESG Risk Moment|NNIP Risk Indic|Water Intensity)\s*(\([0-9]+\))?'), false) AS known_sheet,
       coalesce(bool_or(cells[4] = 'Filter Level 3'), false) AS has_header
FROM sheet_rows
GROUP BY source_path, sheet_index
