-- The open or closed accounts that each organization owns at the start of each month.
-- uses: ownership_bridge, account_universe, account_closures, monthly_usage
SELECT org_id, observed_on AS cohort_month, bridge.account_id, program_id,
    coalesce(gross_spend, 0) AS gross_spend, coalesce(volume, 0) AS volume
FROM ownership_bridge AS bridge
JOIN account_universe USING (account_id)
LEFT JOIN account_closures USING (account_id)
LEFT JOIN monthly_usage AS used
    ON used.account_id = bridge.account_id AND used.cohort_month = observed_on
WHERE edge = 'start' AND open_date <= last_day(observed_on)
