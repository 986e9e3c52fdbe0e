-- Each sheet's first 'Filter Level 3' row exploded by position; repeated texts get '.k'.
WITH h AS (
    SELECT source_path, sheet_index, arg_min(cells, row_num) AS cells
    FROM sheet_rows WHERE cells[4] = 'Filter Level 3' GROUP BY source_path, sheet_index
),
e AS (SELECT source_path, sheet_index, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS position, unnest(cells) AS text FROM h)
SELECT source_path, sheet_index, position,
       CASE WHEN text IS NULL THEN NULL
            WHEN row_number() OVER (PARTITION BY source_path, sheet_index, text ORDER BY position) = 1 THEN text
            ELSE text || '.' || CAST(row_number() OVER (PARTITION BY source_path, sheet_index, text ORDER BY position) - 1 AS VARCHAR) END AS name
FROM e
