-- Fetches, unreadable bodies, postings and late landings per platform and status.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads),
a AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
              CASE WHEN platform IN ('Ashby', 'Greenhouse', 'Workable') THEN json_extract(body, '$.jobs')
                   WHEN platform IN ('Lever', 'Rippling') THEN body::JSON END END AS arr
  FROM p),
b AS (
  SELECT *, json_type(arr) = 'ARRAY' AS readable,
         CASE WHEN json_type(arr) = 'ARRAY' THEN
           (SELECT count(*) FROM range(CAST(json_array_length(arr) AS BIGINT)) t(i)
             WHERE json_type(json_extract(arr, '$[' || i || ']')) = 'OBJECT') ELSE 0 END AS n
  FROM a)
SELECT platform, status, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200 AND NOT coalesce(readable, false)) AS unreadable,
       sum(n)::BIGINT AS postings,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 6 HOUR) AS late
FROM b GROUP BY platform, status
