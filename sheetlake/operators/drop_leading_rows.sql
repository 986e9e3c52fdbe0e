-- Rows after each sheet's six-row preamble.
SELECT source_path, sheet_index, row_num, cells FROM sheet_rows WHERE row_num > 6
