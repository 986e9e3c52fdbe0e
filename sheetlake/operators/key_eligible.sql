-- Rows whose first (or, if empty, second) filter level can start a record key.
SELECT source_path, sheet_index, row_num,
       coalesce(x IS NOT NULL AND x <> '' AND x NOT IN ('Layout', 'ESG Active Attributions MTD', 'Filter Level 1', 'Filter Level 2', 'Portfolio Full Name'), false) AS eligible
FROM (SELECT *, coalesce(nullif(cells[2], ''), cells[3]) AS x FROM sheet_rows)
