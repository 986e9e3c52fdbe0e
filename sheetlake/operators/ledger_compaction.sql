-- One ledger entry per processed path; its name is the recorded name equal to
-- the path's base name when there is one, else the earliest record's name.
SELECT path,
       coalesce(max(name) FILTER (WHERE name = regexp_extract(path, '([^/]*)$', 1)),
                first(name ORDER BY recorded_at, batch_id, name)) AS name,
       min(batch_id) AS first_batch, min(recorded_at) AS first_recorded, count(*) AS entries
FROM ledger GROUP BY path
