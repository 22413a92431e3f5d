-- The latest month's live customers that own an account reported in that month.
-- uses: master_table
WITH latest AS (
    SELECT org_id, cohort_month, status, open_accounts, volume
    FROM master_table
    WHERE NOT is_noise AND NOT is_post_attrition AND open_accounts > 0
    QUALIFY cohort_month = max(cohort_month) OVER ()
)
SELECT *
FROM latest
WHERE EXISTS (
    FROM ownership_history AS history
    JOIN accounts USING (account_uri) JOIN account_activity USING (account_id)
    WHERE history.org_id = latest.org_id AND date_trunc('month', activity_month) = cohort_month
        AND valid_from::DATE <= cohort_month AND (valid_to IS NULL OR valid_to::DATE > cohort_month)
)
