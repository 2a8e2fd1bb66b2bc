-- Companies with updated_at set for every one a payload fetched.
SELECT c.id, c.name, c.type, c.description, c.platform,
       CASE WHEN EXISTS (SELECT 1 FROM payloads p WHERE p.company_code = c.name AND p.platform = c.platform)
            THEN TIMESTAMPTZ '2026-03-30 00:00:00+00' ELSE c.updated_at END AS updated_at
FROM companies c
