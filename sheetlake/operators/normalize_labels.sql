-- 'Portfolio Short Name' -> 'Portfolio Code' in D, 'Date' -> 'Reporting Date' in E.
SELECT source_path, sheet_index, row_num,
       list_transform(cells, lambda x, i: CASE WHEN i = 4 THEN replace(x, 'Portfolio Short Name', 'Portfolio Code')
                                               WHEN i = 5 THEN replace(x, 'Date', 'Reporting Date') ELSE x END) AS cells
FROM sheet_rows
