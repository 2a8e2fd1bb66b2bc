-- Verdict, remote rule and gazetteer decision for each distinct job location (country US).
WITH x AS (SELECT DISTINCT location FROM jobs WHERE location IS NOT NULL),
c AS (
  SELECT location,
         list_concat([trim(lower(location))],
                     list_reverse(list_transform(string_split(lower(location), ','), lambda s: trim(s)))) AS cands
  FROM x),
e AS (SELECT location, unnest(cands) AS cand, generate_subscripts(cands, 1) AS i FROM c),
g AS (
  SELECT e.location, arg_min(z.country_code, e.i) AS gcc
  FROM e JOIN gazetteer z ON z.place = e.cand GROUP BY e.location),
d AS (
  SELECT x.location, v.country_code AS vcc, g.gcc,
         contains(lower(x.location), 'remote')
           AND (contains(x.location, 'United States') OR contains(x.location, 'US')) AS remote
  FROM x LEFT JOIN location_verdicts v ON v.location = x.location LEFT JOIN g ON g.location = x.location)
SELECT location,
       CASE WHEN vcc IS NOT NULL THEN vcc = 'US' WHEN remote THEN true
            WHEN gcc IS NOT NULL THEN gcc = 'US' ELSE false END AS is_match,
       CASE WHEN vcc IS NOT NULL THEN 'verdict' WHEN remote THEN 'remote'
            WHEN gcc IS NOT NULL THEN 'gazetteer' ELSE 'none' END AS source
FROM d
