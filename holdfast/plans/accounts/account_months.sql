-- The main columns of the dense account panel.
-- uses: account_universe, account_closures, account_application_profile, first_purchase
-- uses: monthly_usage, monthly_revenue_and_fees, monthly_case_counts, monthly_declines
-- uses: month_end_receivables, bureau_changes
WITH spine AS (
    SELECT *, (DATE '2023-01-01' + to_months(n::INT))::DATE AS cohort_month,
        date_diff('month', open_date, cohort_month)::INT AS tenure_months,
        date_diff('month', cohort_month, closed_date) AS months_to_close
    FROM account_universe, range(40) AS months(n)
    WHERE tenure_months >= 0
)
SELECT account_id, cohort_month, open_date, spine.closed_date, tenure_months, program_id,
    is_own_brand, is_vip, is_government, is_trucking, credit_score, risk_grade_bucket, is_fraud,
    days_to_first_purchase, active_cards, outstanding_cards,
    (outstanding_cards >= 10) IS NOT TRUE AS is_small_biz,
    coalesce(volume, 0) AS volume, coalesce(out_network_volume, 0) AS out_network_volume,
    coalesce(gross_spend, 0) AS gross_spend, coalesce(transactions, 0) AS transactions,
    coalesce(declines, 0) AS declines, (transactions > 0) IS TRUE AS is_active_month,
    coalesce(revenue, 0) AS revenue, coalesce(late_fees, 0) AS late_fees,
    coalesce(total_fees, 0) AS total_fees, coalesce(requests, 0) AS requests,
    coalesce(cases, 0) AS cases, coalesce(case_fee_waiver, 0) AS case_fee_waiver,
    coalesce(case_termination, 0) AS case_termination, coalesce(credit_limit, 0) AS credit_limit,
    coalesce(balance, 0) AS balance, days_past_due, exposure, bureau_hit IS TRUE AS bureau_hit,
    coalesce(bureau_balance_change_3m, 0) AS bureau_balance_change_3m,
    (months_to_close BETWEEN 0 AND 2) IS TRUE AS closed_next_3m,
    (months_to_close BETWEEN 0 AND 5) IS TRUE AS closed_next_6m,
    (months_to_close BETWEEN 0 AND 7) IS TRUE AS closed_next_8m,
    (months_to_close BETWEEN 0 AND 11) IS TRUE AS closed_next_12m
FROM spine
LEFT JOIN account_closures USING (account_id)
LEFT JOIN account_application_profile USING (account_id)
LEFT JOIN first_purchase USING (account_id)
LEFT JOIN monthly_usage USING (account_id, cohort_month)
LEFT JOIN monthly_revenue_and_fees USING (account_id, cohort_month)
LEFT JOIN monthly_case_counts USING (account_id, cohort_month)
LEFT JOIN monthly_declines USING (account_id, cohort_month)
LEFT JOIN month_end_receivables USING (account_id, cohort_month)
LEFT JOIN bureau_changes USING (account_id, cohort_month)
