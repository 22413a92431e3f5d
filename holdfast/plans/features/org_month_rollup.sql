-- The account panel per owner at the start of the month.
-- uses: account_months, ownership_bridge
SELECT org_id, cohort_month, count(*) AS account_count,
    count(*) FILTER (is_active_month) AS active_accounts, max(tenure_months) AS max_tenure,
    max(risk_grade_bucket) AS risk_grade_bucket, bool_or(is_own_brand) AS is_own_brand,
    bool_or(is_vip) AS is_vip, bool_or(is_small_biz) AS is_small_biz,
    bool_or(is_trucking) AS is_trucking, bool_and(is_government) AS is_government,
    bool_and(is_fraud) AS is_fraud,
    sum(COLUMNS(['volume', 'gross_spend', 'revenue', 'total_fees'])),
    sum(COLUMNS(
        ['transactions', 'declines', 'requests', 'cases', 'case_fee_waiver', 'case_termination']
    ))::BIGINT,
    sum(COLUMNS(['credit_limit', 'balance', 'exposure'])),
    sum(outstanding_cards)::BIGINT AS outstanding_cards
FROM account_months JOIN ownership_bridge USING (account_id)
WHERE observed_on = cohort_month
GROUP BY org_id, cohort_month
