-- Delivery names landed more than once in a channel's input zones, with the latest as winner.
WITH r AS (
    SELECT DISTINCT nullif(regexp_extract(path, '^(.*?/b[0-9]{2})(/|$)', 1), '') AS channel, name, path, modified
    FROM landed_files WHERE zone IN ('Input', 'Input/corrections')
)
SELECT channel, name, count(*) AS copies, first(path ORDER BY modified DESC, path DESC) AS winner_path
FROM r GROUP BY channel, name HAVING count(*) >= 2
