-- Returns (basis points) of each report's Total row in the GICS sheet, per lens.
SELECT code, workbook, rdate, lens, year(rdate) * 12 + month(rdate) AS mon,
       CASE WHEN p BETWEEN -10000 AND 1000000 THEN p END AS p,
       CASE WHEN b BETWEEN -10000 AND 1000000 THEN b END AS b
FROM (
    SELECT s.code, s.rdate, r.source_path, r.sheet_index, r.row_num,
           string_split(r.source_path, '/')[-1] AS workbook,
           CASE regexp_extract(trim(r.sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', 1) WHEN '' THEN 'MTD' WHEN '1' THEN 'QTD' WHEN '2' THEN 'YTD' END AS lens,
           CAST(CASE WHEN regexp_full_match(replace(trim(r.cells[10], ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(trim(r.cells[10], ' '), ',', '') AS DECIMAL(28,10)) END AS DOUBLE) AS p,
           CAST(CASE WHEN regexp_full_match(replace(trim(r.cells[11], ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(trim(r.cells[11], ' '), ',', '') AS DECIMAL(28,10)) END AS DOUBLE) AS b
    FROM sheet_rows r JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE s.known_sheet AND s.code IS NOT NULL AND s.rdate IS NOT NULL
      AND row_num > 6 AND row_num <= last_row - 4 AND TRY_CAST(trim(r.cells[5], ' ') AS DOUBLE) = 1
      AND starts_with(trim(r.sheet_name, E' \t\r\n'), 'ESG Active-Classical GICS')
)
WHERE lens IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, workbook, rdate, lens ORDER BY source_path DESC, sheet_index, row_num) = 1
