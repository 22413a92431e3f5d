-- What the models read of each organization and month.
-- uses: master_table, org_months, org_month_rollup, org_status, org_sentiment
-- uses: ratio_features, trend_features, activity_features
WITH sizes AS (
    SELECT org_id, date_trunc('month', month_end)::DATE AS cohort_month, account_count AS owned
    FROM org_status
)
SELECT org_id, cohort_month, status, open_accounts, target_8m, target_hard_8m, target_silent_8m,
    is_noise, is_post_attrition, immature_8m, short_history_15m,
    CASE WHEN outstanding_cards > 250 THEN 'Enterprise'
         WHEN outstanding_cards > 9 THEN 'Mid Market'
         WHEN outstanding_cards > 0 THEN 'Micro & Small'
         ELSE 'Unknown' END AS fleet_segment,
    totals.revenue / owned AS revenue_per_account,
    gross_spend_blended_3m, decline_rate, decline_rate_6m, active_rate_12m, fee_ratio,
    fee_ratio_lag1, fee_ratio_trend, velocity_3v12, velocity_yoy, worst_mom_ratio, volume_avg_3m,
    volume_vs_peak, case_trend, cases_per_1k_gallons, totals.account_count, cases_lag2, calls,
    poor_calls, months_since_termination_case, total_fees_lag1, sentiment_avg_3m, sentiment_delta,
    is_trucking, is_small_biz, has_contacted
FROM master_table
JOIN org_month_rollup AS totals USING (org_id, cohort_month)
JOIN org_months USING (org_id, cohort_month)
JOIN ratio_features USING (org_id, cohort_month)
JOIN trend_features USING (org_id, cohort_month)
JOIN activity_features USING (org_id, cohort_month)
JOIN org_sentiment USING (org_id, cohort_month)
LEFT JOIN sizes USING (org_id, cohort_month)
