-- Measures set against each other and against their own past.
-- uses: org_month_pairs
WITH means AS (
    SELECT org_id, cohort_month, now,
        avg(past.gross_spend) FILTER (back < 3) AS spend_3,
        avg(past.gross_spend) FILTER (back < 6) AS spend_6,
        avg(past.gross_spend) FILTER (back < 12) AS spend_12,
        avg(past.volume) FILTER (back < 3) AS volume_3,
        avg(past.volume) FILTER (back < 12) AS volume_12,
        avg(past.transactions) FILTER (back < 3) AS transactions_3,
        avg(past.transactions) FILTER (back < 12) AS transactions_12,
        sum(past.declines) FILTER (back BETWEEN 1 AND 6) AS earlier_declines,
        sum(past.attempts) FILTER (back BETWEEN 1 AND 6) AS earlier_attempts,
        max(past.fee_share) FILTER (back = 1) AS fee_ratio_lag1,
        max(past.volume) FILTER (back > 0) AS peak
    FROM org_month_pairs
    GROUP BY org_id, cohort_month, now
)
SELECT org_id, cohort_month, now.balance / nullif(now.credit_limit, 0) AS utilization,
    now.declines / nullif(now.attempts, 0) AS decline_rate,
    earlier_declines / nullif(earlier_attempts, 0) AS decline_rate_6m,
    now.revenue / nullif(now.volume, 0) AS revenue_per_gallon,
    now.fee_share AS fee_ratio, fee_ratio_lag1,
    1000 * now.cases / nullif(volume_3, 0) AS cases_per_1k_gallons,
    volume_3 / nullif(peak, 0) AS volume_vs_peak,
    2 * spend_3 / nullif(spend_3 + spend_12, 0) AS gross_spend_blended_3m,
    2 * spend_6 / nullif(spend_6 + spend_12, 0) AS gross_spend_blended_6m,
    2 * volume_3 / nullif(volume_3 + volume_12, 0) AS volume_blended_3m,
    2 * transactions_3 / nullif(transactions_3 + transactions_12, 0) AS transactions_blended_3m
FROM means
