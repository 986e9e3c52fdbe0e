-- Each request's expected file, found in its channel's Input zone (latest landing wins).
WITH r AS ({{delivery_name}}),
q AS (SELECT p.request_id, p.channel, r.name AS expected_name FROM period_requests p JOIN r USING (request_id))
SELECT request_id, expected_name,
       (SELECT l.path FROM landed_files l
        WHERE l.zone = 'Input' AND l.name = q.expected_name AND starts_with(l.path, q.channel || '/')
        ORDER BY l.modified DESC, l.path DESC LIMIT 1) AS path,
       (SELECT count(*) FROM landed_files l
        WHERE l.zone = 'Input' AND l.name = q.expected_name AND starts_with(l.path, q.channel || '/')) > 0 AS found
FROM q
