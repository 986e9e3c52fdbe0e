-- Sheets curation skips, with the first failing reason.
SELECT source_path, sheet_index, sheet_name,
       CASE WHEN NOT known_sheet THEN 'unknown_sheet' WHEN NOT has_header THEN 'no_header'
            WHEN code IS NULL THEN 'no_code' ELSE 'bad_date' END AS reason
FROM ({{sheet_info}})
WHERE NOT known_sheet OR code IS NULL OR rdate IS NULL
