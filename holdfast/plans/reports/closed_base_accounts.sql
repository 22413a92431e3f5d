-- The own-brand accounts of April 2025 that were closed by the end of April 2026.
-- uses: account_months, account_closures
SELECT account_id, cohort_month AS observed_on, volume, revenue, outstanding_cards, max_attrition_type
FROM account_months JOIN account_closures USING (account_id)
WHERE cohort_month = DATE '2025-04-01' AND is_own_brand
    AND max_closed_date BETWEEN DATE '2025-04-02' AND DATE '2026-04-30'
