-- Distinct unreadable measure texts in report bodies.
WITH r AS (SELECT *, max(row_num) OVER (PARTITION BY source_path, sheet_index) AS last_row FROM sheet_rows),
v AS (SELECT source_path, unnest(cells[7:17]) AS value FROM r WHERE row_num >= 8 AND row_num <= last_row - 4)
SELECT value, count(*) AS occurrences, count(DISTINCT source_path) AS workbooks
FROM v
WHERE value IS NOT NULL
  AND NOT regexp_full_match(replace(trim(value, ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY value
