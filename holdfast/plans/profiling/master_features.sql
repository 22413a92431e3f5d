-- Every feature of the master table, with the risk grade as its place in sorted order.
-- uses: org_month_rollup, org_months, master_table, owned_accounts, monthly_case_counts
WITH counted AS (
    SELECT org_id, cohort_month, coalesce(sum(COLUMNS('^case.*')), 0)
    FROM owned_accounts LEFT JOIN monthly_case_counts USING (account_id, cohort_month)
    GROUP BY org_id, cohort_month
), lagged AS (
    SELECT * EXCLUDE (cases, case_fee_waiver, case_termination),
        lag(COLUMNS('^(cases?_.*)'), 1) OVER history AS '\1_lag1',
        lag(COLUMNS('^(cases?_.*)'), 2) OVER history AS '\1_lag2'
    FROM counted
    WINDOW history AS (PARTITION BY org_id ORDER BY cohort_month)
), derived AS (
    SELECT * EXCLUDE (account_count, volume, gross_spend, revenue, total_fees, declines, cases) FROM org_months
)
SELECT * REPLACE (
    if(risk_grade_bucket IS NULL, NULL, dense_rank() OVER (ORDER BY risk_grade_bucket)) AS risk_grade_bucket
)
FROM org_month_rollup
JOIN derived USING (org_id, cohort_month)
JOIN lagged USING (org_id, cohort_month)
JOIN (SELECT org_id, cohort_month, open_accounts FROM master_table) USING (org_id, cohort_month)
