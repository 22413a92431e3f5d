-- The size of each output of a monthly run; none depends on the fitted models.
-- uses: org_status, account_months, master_table, account_geo, feature_profile
-- uses: scoring_cohort, contact_accounts
SELECT 'org_status' AS artifact, count(*) AS row_count FROM org_status
UNION ALL SELECT 'account_months', count(*) FROM account_months
UNION ALL SELECT 'model_features', count(*) FROM master_table
UNION ALL SELECT 'account_geo', count(*) FROM account_geo
UNION ALL SELECT 'feature_profile', count(*) FROM feature_profile
UNION ALL SELECT 'predictions', count(*) FROM scoring_cohort
UNION ALL
SELECT 'outreach', count(*)
FROM contact_accounts SEMI JOIN scoring_cohort USING (org_id)
WHERE NOT has_ineligible_account AND volume >= 100
