-- Company slugs of hits on the searched platform's board host.
WITH pg AS (SELECT DISTINCT ON (page_id) * FROM search_pages),
arts AS (
  SELECT search_id, platform, role, page, unnest(l) AS article, generate_subscripts(l, 1) AS ord
  FROM (SELECT *, regexp_extract_all(html, '(?is)<article\b[^>]*>.*?</article>') AS l FROM pg)),
tagged AS (
  SELECT *, regexp_extract(article, '(?is)^<article\b[^>]*>') AS opening,
            regexp_extract(article, '(?is)<a(?:\s[^>]*)?>') AS first_link
  FROM arts),
hits0 AS (
  SELECT search_id, platform, role, page, ord,
         CASE WHEN regexp_extract(first_link, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1) <> ''
              THEN regexp_extract(first_link, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1)
              ELSE regexp_extract(first_link, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2) END AS href
  FROM tagged
  WHERE regexp_matches(opening, '(?is)\sdata-testid\s*=\s*(?:"result"|''result'')')
    AND regexp_matches(first_link, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)'')')),
hits AS (
  SELECT search_id, platform, role, page, ord, href FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, href ORDER BY page, ord) AS n FROM hits0) WHERE n = 1),
ranked AS (
  SELECT search_id, platform, role, page,
         CAST(row_number() OVER (PARTITION BY search_id ORDER BY page, ord) AS INTEGER) AS rank, href
  FROM hits),
s AS (
  SELECT *, 'https://' || lower(platform) || '.jobs.example/' AS prefix FROM ranked)
SELECT search_id, platform, role, page, rank,
       split_part(substr(href, length(prefix) + 1), '/', 1) AS slug
FROM s
WHERE starts_with(href, prefix) AND split_part(substr(href, length(prefix) + 1), '/', 1) <> ''
