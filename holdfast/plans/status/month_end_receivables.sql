-- All rows of an account's last reported day in each month, combined.
WITH last_day_rows AS (
    SELECT *, date_trunc('month', business_date)::DATE AS cohort_month
    FROM receivables_daily
    QUALIFY business_date = max(business_date) OVER (PARTITION BY account_id, cohort_month)
), combined AS (
    SELECT account_id, cohort_month, business_date AS reported_on,
        max(credit_limit)::DECIMAL(38, 2) AS credit_limit, max(days_past_due) AS days_past_due,
        max(balance)::DECIMAL(38, 2) AS balance,
        coalesce(sum(aged_balance), 0) + coalesce(sum(invoice_balance), 0) AS exposure,
        count(*) FILTER (recourse_code IN ('82', '92', 'LI', 'LB')) > 0 AS fraud_or_bankruptcy
    FROM last_day_rows
    GROUP BY account_id, cohort_month, business_date
)
SELECT *, (fraud_or_bankruptcy OR exposure > 175 AND days_past_due >= 60) IS TRUE AS credit_risk
FROM combined
