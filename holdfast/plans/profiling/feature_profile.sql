-- The ratings of the organization panel's main numeric columns.
-- uses: org_months, master_feature_profile
SELECT * EXCLUDE (kind)
FROM master_feature_profile
WHERE kind = 'number' AND feature IN (SELECT unnest(json_keys(to_json(panel))) FROM (FROM org_months LIMIT 1) AS panel)
