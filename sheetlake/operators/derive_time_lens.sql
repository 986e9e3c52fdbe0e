-- Lens by the sheet name's '(n)' suffix, and the dimension it names.
SELECT source_path, sheet_index, sheet_name,
       CASE WHEN suffix = '' THEN 'MTD' WHEN suffix = '1' THEN 'QTD' WHEN suffix = '2' THEN 'YTD' END AS time_lens,
       CASE WHEN starts_with(base_name, 'ESG Active-') THEN trim(substr(base_name, 12), ' ') ELSE base_name END AS dimension
FROM (
    SELECT DISTINCT source_path, sheet_index, sheet_name,
           regexp_extract(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', 1) AS suffix,
           trim(regexp_replace(trim(sheet_name, E' \t\r\n'), '\(([0-9]+)\)$', ''), ' ') AS base_name
    FROM sheet_rows
)
