-- First and last sighting, fetches and latest title of each raw posting.
WITH p AS (
  SELECT DISTINCT ON (payload_id) payload_id, platform, company_code, status, fetched_at, body FROM payloads),
a AS (
  SELECT payload_id, platform, company_code, fetched_at,
         CASE WHEN platform IN ('Ashby', 'Greenhouse', 'Workable') THEN json_extract(body, '$.jobs')
              WHEN platform IN ('Lever', 'Rippling') THEN body::JSON END AS arr
  FROM p WHERE status = 200 AND json_valid(body)),
postings AS (
  SELECT payload_id, platform, company_code, fetched_at, CAST(i AS INTEGER) AS position,
         json_extract(arr, '$[' || i || ']') AS j
  FROM a, range(CAST(json_array_length(arr) AS BIGINT)) t(i)
  WHERE json_type(arr) = 'ARRAY' AND json_type(json_extract(arr, '$[' || i || ']')) = 'OBJECT'),
titled AS (
  SELECT *, CASE platform WHEN 'Lever' THEN json_extract_string(j, '$.text')
                          WHEN 'Rippling' THEN json_extract_string(j, '$.name')
                          ELSE json_extract_string(j, '$.title') END AS title
  FROM postings),
ids AS (
  SELECT *, CASE platform WHEN 'Workable' THEN coalesce(json_extract_string(j, '$.shortcode'),
                                                         CASE WHEN json_extract(j, '$.shortcode') IS NULL THEN '' END)
                          WHEN 'Rippling' THEN json_extract_string(j, '$.uuid')
                          ELSE json_extract_string(j, '$.id') END AS posting_id
  FROM titled)
SELECT platform, company_code, posting_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT payload_id) AS fetches,
       arg_max(title, (fetched_at, payload_id, position)) AS last_title
FROM ids WHERE posting_id IS NOT NULL
GROUP BY platform, company_code, posting_id
