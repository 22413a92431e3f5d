-- One ranking of all account months per feature.
-- uses: monthly_usage
WITH wide AS (
    SELECT account_id, cohort_month,
        COLUMNS(['volume', 'transactions', 'outstanding_cards'])::DECIMAL(38, 2)
    FROM monthly_usage
), ranked AS (
    SELECT feature, account_id, cohort_month, feature_value,
        row_number() OVER (
            PARTITION BY feature ORDER BY feature_value, md5(account_id || cohort_month)
        ) AS row_rank,
        count(*) OVER (PARTITION BY feature) AS n
    FROM (UNPIVOT wide ON volume, transactions, outstanding_cards INTO NAME feature VALUE feature_value)
)
SELECT * EXCLUDE (n), greatest(0, ceil(10 * (row_rank - 1) / nullif(n - 1, 0)) - 1)::INT AS decile
FROM ranked
