-- April's accounts with eligibility, tier and site coverage.
-- uses: owned_accounts, program_tier_lookup, account_geo
WITH members AS (
    SELECT * REPLACE (trim(trim(trim(program_id), '"'), '''') AS program_id)
    FROM owned_accounts
    WHERE cohort_month = DATE '2026-04-01'
)
SELECT members.org_id, account_id, members.program_id, coalesce(tier, 'Unknown') AS tier,
    coalesce(tier_priority, 9999) AS tier_priority,
    coalesce(list_max(eligibility_tags), 'Unknown') AS eligibility,
    lower(trim(eligibility)) = 'risk eligible' AS is_eligible, gross_spend, volume, closest_miles,
    coalesce(sites_5mi, 0) AS sites_5mi, coalesce(sites_25mi, 0) AS sites_25mi,
    coalesce(account_footprint, 'Unknown') AS account_footprint
FROM members JOIN accounts USING (account_id)
LEFT JOIN account_geo USING (account_id)
LEFT JOIN program_tier_lookup AS tiers ON tiers.program_id = nullif(members.program_id, '')
