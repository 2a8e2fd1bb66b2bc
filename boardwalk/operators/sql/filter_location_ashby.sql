-- Ashby postings whose location resolves to US by the platform's rule.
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
f AS (
  SELECT *,
         CASE platform WHEN 'Ashby' THEN json_extract_string(j, '$.location')
                       WHEN 'Greenhouse' THEN CASE WHEN json_type(json_extract(j, '$.location')) = 'OBJECT'
                                                    AND json_type(json_extract(j, '$.location.name')) = 'VARCHAR'
                                                   THEN json_extract_string(j, '$.location.name') END
                       WHEN 'Workable' THEN json_extract_string(j, '$.country')
                       WHEN 'Rippling' THEN json_extract_string(j, '$.workLocation.label') END AS text_a,
         CASE WHEN platform = 'Ashby' THEN json_extract_string(j, '$.address.postalAddress.addressCountry') END AS text_b
  FROM titled),
texts AS (SELECT text_a AS location FROM f WHERE text_a IS NOT NULL UNION SELECT text_b FROM f WHERE text_b IS NOT NULL),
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
  FROM texts LEFT JOIN location_verdicts v ON v.location = texts.location LEFT JOIN gz ON gz.location = texts.location),
judged AS (
  SELECT f.*, coalesce(va.ok, false) AS ok_a, coalesce(vb.ok, false) AS ok_b,
         CASE f.platform
           WHEN 'Ashby' THEN coalesce(va.ok, false) OR coalesce(vb.ok, false)
           WHEN 'Greenhouse' THEN CASE WHEN f.text_a IS NULL THEN true ELSE coalesce(va.ok, false) END
           WHEN 'Lever' THEN coalesce(json_extract_string(f.j, '$.country') = 'US', false)
           WHEN 'Workable' THEN coalesce(json_extract_string(f.j, '$.locations[0].countryCode') = 'US', false) OR coalesce(va.ok, false)
           WHEN 'Rippling' THEN coalesce(va.ok, false)
           ELSE false END AS location_ok
  FROM f LEFT JOIN verdict va ON va.location = f.text_a LEFT JOIN verdict vb ON vb.location = f.text_b)
SELECT payload_id, position, platform, company_code FROM judged WHERE platform = 'Ashby' AND location_ok
