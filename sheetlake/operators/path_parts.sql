-- Parent folder, base name, stem and extension of each landed path.
WITH b AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS base FROM landed_files),
e AS (SELECT *, regexp_full_match(base, '.+\.[^.]*') AS has_ext FROM b)
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN substr(path, 1, length(path) - length(base) - 1) ELSE '' END AS folder,
       base,
       CASE WHEN has_ext THEN regexp_replace(base, '\.[^.]*$', '') ELSE base END AS stem,
       CASE WHEN has_ext THEN lower(regexp_extract(base, '\.([^.]*)$', 1)) ELSE '' END AS extension
FROM e
