-- Record key of every row: code_DATE_lens_F1[_F2] when eligible.
WITH r AS (
    SELECT r.source_path, r.sheet_index, r.row_num, r.cells, s.code, s.rdate,
           regexp_extract(trim(r.sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', 1) AS suffix,
           coalesce(nullif(r.cells[2], ''), r.cells[3]) AS x
    FROM sheet_rows r JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
),
l AS (SELECT *, CASE WHEN suffix = '' THEN 'MTD' WHEN suffix = '1' THEN 'QTD' WHEN suffix = '2' THEN 'YTD' END AS lens FROM r)
SELECT source_path, sheet_index, row_num,
       CASE WHEN x IS NOT NULL AND x <> '' AND x NOT IN ('Layout', 'ESG Active Attributions MTD', 'Filter Level 1', 'Filter Level 2', 'Portfolio Full Name')
                 AND code IS NOT NULL AND rdate IS NOT NULL AND lens IS NOT NULL
            THEN concat_ws('_', code, upper(strftime(rdate, '%d-%b-%Y')), lens, coalesce(cells[2], ''), cells[3]) END AS Unique_id
FROM l
