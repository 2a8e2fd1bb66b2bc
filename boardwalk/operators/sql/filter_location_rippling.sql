-- Rippling postings whose work location label resolves to US.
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
texts AS (SELECT DISTINCT t AS location FROM (SELECT json_extract_string(j, '$.workLocation.label') AS t FROM postings WHERE platform = 'Rippling') WHERE t IS NOT NULL),
cands AS (
  SELECT location,
         list_concat([trim(lower(location))],
                     list_reverse(list_transform(string_split(lower(location), ','), lambda s: trim(s)))) AS cs
  FROM texts),
ex AS (SELECT location, unnest(cs) AS cand, generate_subscripts(cs, 1) AS i FROM cands),
gz AS (SELECT ex.location, arg_min(z.country_code, ex.i) AS gcc FROM ex JOIN gazetteer z ON z.place = ex.cand GROUP BY ex.location),
verdict AS (
  SELECT texts.location,
         CASE WHEN v.country_code IS NOT NULL THEN v.country_code = 'US'
              WHEN contains(lower(texts.location), 'remote')
                   AND (contains(texts.location, 'United States') OR contains(texts.location, 'US')) THEN true
              WHEN gz.gcc IS NOT NULL THEN gz.gcc = 'US' ELSE false END AS ok
  FROM texts LEFT JOIN location_verdicts v ON v.location = texts.location LEFT JOIN gz ON gz.location = texts.location)
SELECT p.payload_id, p.position, p.platform, p.company_code
FROM postings p JOIN verdict v ON v.location = json_extract_string(p.j, '$.workLocation.label')
WHERE p.platform = 'Rippling' AND v.ok
