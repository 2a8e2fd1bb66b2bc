-- Lever postings whose commitment is missing or mentions full-time.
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
e AS (SELECT *, json_extract_string(j, '$.categories.commitment') AS commitment FROM postings WHERE platform = 'Lever')
SELECT payload_id, position, platform, company_code, commitment
FROM e
WHERE commitment IS NULL OR contains(commitment, 'Full-time')
