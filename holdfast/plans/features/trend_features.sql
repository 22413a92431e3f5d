-- Recent values against earlier ones.
-- uses: org_month_pairs
SELECT org_id, cohort_month,
    now.balance / nullif(now.credit_limit, 0)
        - sum(past.balance) FILTER (back < 3) / nullif(sum(past.credit_limit) FILTER (back < 3), 0)
        AS utilization_trend,
    now.gross_spend / nullif(max(past.gross_spend) FILTER (back = 1), 0) - 1 AS spend_growth,
    now.account_count / max(past.account_count) FILTER (back = 6) - 1 AS account_growth,
    avg(past.requests) FILTER (back < 3) / nullif(avg(past.requests) FILTER (back < 6), 0)
        AS request_trend,
    avg(past.cases) FILTER (back < 3) / nullif(avg(past.cases) FILTER (back < 6), 0) AS case_trend,
    sum(past.declines) FILTER (back < 3) / nullif(sum(past.attempts) FILTER (back < 3), 0)
        - sum(past.declines) FILTER (back BETWEEN 1 AND 6)
        / nullif(sum(past.attempts) FILTER (back BETWEEN 1 AND 6), 0) AS decline_trend,
    now.credit_limit - avg(past.credit_limit) FILTER (back < 6) AS limit_change,
    bool_or(back < 6 AND past.case_fee_waiver > 0) AS recent_fee_waiver,
    now.fee_share - avg(past.fee_share) FILTER (back BETWEEN 3 AND 5) AS fee_ratio_trend
FROM org_month_pairs
GROUP BY org_id, cohort_month, now
