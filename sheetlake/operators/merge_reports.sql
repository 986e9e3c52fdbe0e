-- Curated rows of each lens, with the QTD rows given twice.
WITH c AS ({{curate_attribution}})
SELECT source_path, sheet_index, row_num, time_lens, Unique_id FROM c WHERE time_lens = 'MTD'
UNION ALL SELECT source_path, sheet_index, row_num, time_lens, Unique_id FROM c WHERE time_lens = 'QTD'
UNION ALL SELECT source_path, sheet_index, row_num, time_lens, Unique_id FROM c WHERE time_lens = 'YTD'
UNION ALL SELECT source_path, sheet_index, row_num, time_lens, Unique_id FROM c WHERE time_lens = 'QTD'
