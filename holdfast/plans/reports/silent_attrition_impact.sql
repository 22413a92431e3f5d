-- Silent organizations and their own-brand business a year earlier.
-- uses: account_months, ownership_bridge, reported_status
WITH base AS (
    SELECT org_id, volume, revenue
    FROM account_months JOIN ownership_bridge USING (account_id)
    WHERE cohort_month = DATE '2025-04-01' AND observed_on = cohort_month AND is_own_brand
)
SELECT count(DISTINCT org_id) AS silent_orgs, sum(volume) AS volume_missed,
    sum(revenue) AS revenue_missed
FROM reported_status LEFT JOIN base USING (org_id)
WHERE contains(status, 'Silent')
