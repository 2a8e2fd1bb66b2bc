-- Whether each stored job is still listed by its company's board, and since when it is not.
WITH p AS (
  SELECT DISTINCT ON (payload_id) payload_id, platform, company_code, fetched_at, body FROM payloads
  WHERE status = 200 AND json_valid(body)),
a AS (
  SELECT payload_id, platform, company_code, fetched_at,
         CASE WHEN platform IN ('Ashby', 'Greenhouse', 'Workable') THEN json_extract(body, '$.jobs')
              WHEN platform IN ('Lever', 'Rippling') THEN body::JSON END AS arr
  FROM p),
readable AS (
  SELECT c.id AS company_id, a.payload_id, a.platform, a.fetched_at, a.arr,
         lead(a.fetched_at) OVER (PARTITION BY c.id ORDER BY a.fetched_at, a.payload_id) AS missing_at
  FROM a JOIN (SELECT DISTINCT id, name, platform FROM companies) c ON c.name = a.company_code AND c.platform = a.platform
  WHERE json_type(a.arr) = 'ARRAY'),
postings AS (
  SELECT company_id, payload_id, platform, fetched_at, missing_at, json_extract(arr, '$[' || i || ']') AS j
  FROM readable, range(CAST(json_array_length(arr) AS BIGINT)) t(i)
  WHERE json_type(json_extract(arr, '$[' || i || ']')) = 'OBJECT'),
ids AS (
  SELECT company_id, payload_id, fetched_at, missing_at,
         CASE platform WHEN 'Workable' THEN coalesce(json_extract_string(j, '$.shortcode'),
                                                     CASE WHEN json_extract(j, '$.shortcode') IS NULL THEN '' END)
                       WHEN 'Rippling' THEN json_extract_string(j, '$.uuid')
                       ELSE json_extract_string(j, '$.id') END AS posting_id
  FROM postings),
last AS (
  SELECT company_id, posting_id, max(fetched_at) AS last_listed,
         arg_max(coalesce(missing_at, 'infinity'::TIMESTAMP), (fetched_at, payload_id)) AS missing_at
  FROM ids WHERE posting_id IS NOT NULL GROUP BY company_id, posting_id),
boards AS (SELECT company_id, min(fetched_at) AS first_fetch FROM readable GROUP BY company_id),
found AS (
  SELECT j.id, b.first_fetch, l.last_listed,
         CASE WHEN l.posting_id IS NULL THEN b.first_fetch
              WHEN l.missing_at < 'infinity'::TIMESTAMP THEN l.missing_at END AS closed_at
  FROM jobs j LEFT JOIN boards b ON b.company_id = j.company_id
  LEFT JOIN last l ON l.company_id = j.company_id AND l.posting_id = j.platform_job_id)
SELECT id,
       CASE WHEN first_fetch IS NULL THEN 'unknown' WHEN closed_at IS NULL THEN 'open' ELSE 'closed' END AS state,
       last_listed, closed_at
FROM found
