WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce("text", '') AS body,
           regexp_extract_all(coalesce("text", ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), flags AS (
    SELECT d.part,
           len(words) < 200 AS fails_a,
           100 * len(list_distinct(words)) < 50 * len(words) AS fails_b,
           100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) AS fails_c,
           regexp_matches(body, '[#$%&*|]') AS fails_d,
           coalesce(doc_id > min(doc_id) OVER (PARTITION BY body), false) AS fails_e,
           coalesce(l.quality = 1, false) AS good,
           coalesce(l.toxic = 1, false) AS toxic
    FROM texts d LEFT JOIN labels l USING (doc_id)
), failures AS (
    SELECT part, good, toxic, count(*) AS n,
           (CASE WHEN fails_a THEN 'A' ELSE '' END) || (CASE WHEN fails_b THEN 'B' ELSE '' END)
           || (CASE WHEN fails_c THEN 'C' ELSE '' END) || (CASE WHEN fails_d THEN 'D' ELSE '' END)
           || (CASE WHEN fails_e THEN 'E' ELSE '' END) AS failed
    FROM flags GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) AS r(step)
), fates AS (
    SELECT part, filter_order, step, letter, n, good, toxic, failed,
           contains(failed, letter) AS fails,
           earlier <> '' AND regexp_matches(failed, '[' || earlier || 'x]') AS gone
    FROM failures, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           sum(n) FILTER (NOT gone AND NOT fails) AS kept,
           sum(n) FILTER (NOT gone AND fails) AS removed,
           sum(n) FILTER (gone AND fails) AS redundant,
           sum(n) FILTER (failed = letter) AS unique_fails,
           sum(n) FILTER (NOT gone AND fails AND good) AS good_lost,
           sum(n) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(redundant, 0) AS BIGINT) AS redundant,
       CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost,
       CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(coalesce(sum(removed) OVER (PARTITION BY part, letter), 0) AS BIGINT) AS shapley
FROM counts
