-- Parent (nearest earlier row with a smaller level), depth and root of every body row.
WITH RECURSIVE r AS (SELECT *, max(row_num) OVER (PARTITION BY source_path, sheet_index) AS last_row FROM sheet_rows),
b AS (
    SELECT DISTINCT source_path, sheet_index, row_num, CAST(lv AS INTEGER) AS level
    FROM (
        SELECT *, CASE WHEN regexp_full_match(trim(cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(cells[5], ' ') AS DOUBLE) END AS lv
        FROM r WHERE row_num >= 8 AND row_num <= last_row - 4
    )
    WHERE lv = floor(lv) AND abs(lv) < 2147483648
),
links AS (
    SELECT c.source_path, c.sheet_index, c.row_num, c.level,
           (SELECT max(p.row_num) FROM b p
            WHERE p.source_path = c.source_path AND p.sheet_index = c.sheet_index
              AND p.row_num < c.row_num AND p.level < c.level) AS parent_row_num
    FROM b c
),
chain(source_path, sheet_index, row_num, anc, depth, root) AS (
    SELECT source_path, sheet_index, row_num, parent_row_num, 0, row_num FROM links
    UNION ALL
    SELECT c.source_path, c.sheet_index, c.row_num, l.parent_row_num, c.depth + 1, c.anc
    FROM chain c JOIN links l
      ON l.source_path = c.source_path AND l.sheet_index = c.sheet_index AND l.row_num = c.anc
)
SELECT l.source_path, l.sheet_index, l.row_num, l.level, l.parent_row_num,
       CAST(max(c.depth) AS INTEGER) AS depth, CAST(arg_max(c.root, c.depth) AS INTEGER) AS root_row_num
FROM links l JOIN chain c ON c.source_path = l.source_path AND c.sheet_index = l.sheet_index AND c.row_num = l.row_num
GROUP BY l.source_path, l.sheet_index, l.row_num, l.level, l.parent_row_num
