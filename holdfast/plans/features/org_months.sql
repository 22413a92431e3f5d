-- The main columns of the organization panel with its history features.
-- uses: org_month_pairs
SELECT org_id, cohort_month, now.account_count, now.volume, now.gross_spend, now.revenue,
    now.total_fees, now.declines, now.cases,
    avg(past.volume) FILTER (back < 3) AS volume_avg_3m,
    avg(past.volume) FILTER (back < 6) AS volume_avg_6m,
    avg(past.volume) FILTER (back < 12) AS volume_avg_12m,
    max(past.volume) FILTER (back < 3) AS volume_max_3m,
    sum(past.volume) FILTER (back < 3) AS volume_sum_3m,
    max(past.exposure) FILTER (back < 3) AS exposure_max_3m,
    avg(past.exposure) FILTER (back < 6) AS exposure_avg_6m,
    coalesce(volume_avg_3m / nullif(greatest(volume_avg_12m, 0), 0), 1) AS velocity_3v12,
    coalesce(
        volume_avg_3m / nullif(greatest(avg(past.volume) FILTER (back BETWEEN 12 AND 14), 0), 0), 1
    ) AS velocity_yoy,
    max(mom) FILTER (back = 0) AS volume_mom_ratio,
    min(mom) FILTER (back BETWEEN 1 AND 12) AS worst_mom_ratio,
    (sum((past.volume = 0)::INT) FILTER (back BETWEEN 1 AND 24))::BIGINT AS zero_volume_months,
    bool_or(back = 12 AND past.volume = 0) AND bool_or(back = 6 AND past.volume > 0) AS is_seasonal,
    max(past.total_fees) FILTER (back = 1) AS total_fees_lag1,
    max(past.total_fees) FILTER (back = 2) AS total_fees_lag2,
    max(past.total_fees) FILTER (back = 4) AS total_fees_lag4,
    max(past.cases) FILTER (back = 1) AS cases_lag1,
    max(past.cases) FILTER (back = 2) AS cases_lag2
FROM (
    SELECT *, lead(past.volume) OVER (PARTITION BY org_id, cohort_month ORDER BY back) AS before,
        if(before > 0, past.volume / before, 1) AS mom
    FROM org_month_pairs
)
GROUP BY org_id, cohort_month, now
