-- ZIP names landed in a channel's Input zone, not archived as done there, except the current one.
WITH b AS (SELECT nullif(regexp_extract(path, '^(.*?/b[0-9]{2})(/|$)', 1), '') AS channel, zone, name FROM landed_files)
SELECT DISTINCT channel, name FROM b
WHERE zone = 'Input' AND ends_with(name, '.zip') AND name <> '30_09_2020.zip'
  AND NOT EXISTS (SELECT 1 FROM b d WHERE d.zone = 'Archive/output' AND d.channel = b.channel AND d.name = b.name)
