-- The text test on column E: contains 'Level', or contains '3' and does not end in '0'.
SELECT source_path, sheet_index, row_num, cells FROM sheet_rows
WHERE contains(cells[5], 'Level') OR (contains(cells[5], '3') AND NOT ends_with(cells[5], '0'))
