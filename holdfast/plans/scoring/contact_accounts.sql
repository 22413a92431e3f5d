-- The best-tier account against the best-served of the others.
-- uses: enriched_accounts
WITH senior AS (
    SELECT DISTINCT ON (org_id) * FROM enriched_accounts ORDER BY tier_priority, account_id
), other AS (
    SELECT DISTINCT ON (org_id) *
    FROM enriched_accounts ANTI JOIN senior USING (org_id, account_id)
    ORDER BY sites_5mi DESC, tier_priority, coalesce(closest_miles, 9999), account_id
), totals AS (
    SELECT org_id, sum(volume) AS volume, sum(gross_spend) AS spend,
        NOT bool_and(is_eligible) AS has_ineligible_account
    FROM enriched_accounts
    GROUP BY ALL
)
SELECT totals.*,
    CASE WHEN other.account_id IS NULL THEN 'R1'
         WHEN senior.closest_miles IS NULL THEN 'R5'
         WHEN senior.sites_5mi >= 3 AND senior.closest_miles <= 2 THEN 'R2'
         WHEN other.sites_5mi - senior.sites_5mi >= 3 THEN 'R3'
         ELSE 'R4' END AS contact_rule,
    if(contact_rule = 'R3', other.account_id, senior.account_id) AS contact_account_id,
    if(contact_rule = 'R3', other.program_id, senior.program_id) AS contact_program_id
FROM totals JOIN senior USING (org_id) LEFT JOIN other USING (org_id)
