-- Level-3 bucket weight against the sum of the level-4 holdings beneath it.
WITH u AS (
    SELECT DISTINCT r.source_path, r.sheet_index, r.row_num, r.cells
    FROM sheet_rows r JOIN ({{sheet_info}}) s ON r.source_path = s.source_path AND r.sheet_index = s.sheet_index
    WHERE s.known_sheet AND s.code IS NOT NULL AND s.rdate IS NOT NULL
),
l AS (
    SELECT source_path, sheet_index, row_num,
           CASE WHEN regexp_full_match(trim(cells[5], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(cells[5], ' ') AS DOUBLE) END AS lv,
           CASE WHEN regexp_full_match(replace(trim(cells[7], ' '), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(trim(cells[7], ' '), ',', '') AS DECIMAL(28,10)) END AS pw
    FROM u
),
b AS (SELECT source_path, sheet_index, row_num, pw FROM l WHERE lv = 3),
h AS (SELECT source_path, sheet_index, row_num, pw FROM l WHERE lv = 4)
SELECT b.source_path, b.sheet_index, b.row_num, count(*) AS holdings,
       CAST(any_value(b.pw) AS DECIMAL(38,10)) AS bucket_weight,
       CAST(sum(h.pw) AS DECIMAL(38,10)) AS holdings_weight,
       CAST(any_value(b.pw) - sum(h.pw) AS DECIMAL(38,10)) AS diff
FROM h ASOF JOIN b ON h.source_path = b.source_path AND h.sheet_index = b.sheet_index AND h.row_num > b.row_num
GROUP BY b.source_path, b.sheet_index, b.row_num
