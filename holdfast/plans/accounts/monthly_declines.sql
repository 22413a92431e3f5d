-- Authorizations with a code other than the two approvals.
SELECT account_id, date_trunc('month', occurred_at)::DATE AS cohort_month, count(*) AS declines
FROM card_authorizations
WHERE account_id IS NOT NULL AND result_code NOT IN ('APPROVED', 'APPROVED_PARTIAL_AMOUNT')
GROUP BY ALL
