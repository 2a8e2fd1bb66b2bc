-- Lever companies whose type is null (null-safe equality).
SELECT * FROM companies
WHERE platform IS NOT DISTINCT FROM 'Lever' AND type IS NOT DISTINCT FROM NULL
