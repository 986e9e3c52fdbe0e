-- Record keys held by two or more curated rows.
SELECT Unique_id, count(*) AS row_count,
       count(DISTINCT source_path || chr(1) || CAST(sheet_index AS VARCHAR) || chr(1) || CAST(row_num AS VARCHAR)) AS distinct_rows,
       count(DISTINCT source_path) AS workbook_count
FROM ({{curate_attribution}})
WHERE Unique_id IS NOT NULL
GROUP BY Unique_id HAVING count(*) >= 2
