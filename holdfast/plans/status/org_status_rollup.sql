-- Customer accounts rolled up to their month-end owners.
-- uses: ownership_bridge, account_closures, month_end_receivables
WITH members AS (
    SELECT account_id, org_id, observed_on AS month_end,
        date_trunc('month', observed_on)::DATE AS cohort_month
    FROM ownership_bridge JOIN accounts USING (account_id)
    WHERE edge = 'end' AND coalesce(account_type, 'Account') IN ('Account', 'Contract')
        AND (contains(account_id, '-') OR length(account_id) IN (10, 13))
), used AS (
    SELECT account_id, date_trunc('month', activity_month)::DATE AS cohort_month,
        sum(volume) AS volume, max(tenure_months) AS tenure
    FROM account_activity
    GROUP BY ALL
)
SELECT org_id, month_end, count(*) AS account_count,
    count(*) FILTER (closed_date IS NULL OR closed_date > month_end) AS open_accounts,
    coalesce(sum(volume), 0) AS volume, coalesce(max(tenure), 0) AS max_tenure,
    coalesce(sum(credit_limit), 0) AS credit_limit,
    max(closed_date) FILTER (closed_date <= month_end) AS last_closed_date,
    bool_or(credit_risk) IS TRUE AS credit_risk,
    bool_or(attrition_type = 'Involuntary' AND month_end - closed_date BETWEEN 0 AND 120) IS TRUE
        AS involuntary_close,
    bool_or(attrition_type = 'Conversion' AND month_end - closed_date BETWEEN 0 AND 120) IS TRUE
        AS conversion_close
FROM members
LEFT JOIN used USING (account_id, cohort_month)
LEFT JOIN month_end_receivables USING (account_id, cohort_month)
LEFT JOIN account_closures USING (account_id)
GROUP BY org_id, month_end
