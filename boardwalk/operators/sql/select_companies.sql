-- The five Ashby companies with the smallest ids.
SELECT id, name, platform FROM companies WHERE platform = 'Ashby' ORDER BY id LIMIT 5
