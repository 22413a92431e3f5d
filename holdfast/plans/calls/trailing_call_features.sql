-- Calls in the 30 and 90 days up to the run date.
-- uses: unified_calls
WITH recent AS (
    SELECT *, started_at >= TIMESTAMP '2026-05-15' - to_days(30) AS is_fresh
    FROM unified_calls
    WHERE started_at BETWEEN TIMESTAMP '2026-05-15' - to_days(90) AND TIMESTAMP '2026-05-15'
)
SELECT account_id, count(*) FILTER (is_fresh) AS calls_30d,
    count(*) FILTER (is_fresh AND sentiment <= -10) AS poor_calls_30d,
    calls_30d > 0 AS has_contacted_30d,
    (coalesce(round(100 * sum(sentiment) / count(sentiment)), 2000)::BIGINT * 0.01)::DECIMAL(38, 2)
        AS sentiment_avg_90d
FROM accounts LEFT JOIN recent USING (account_id)
WHERE regexp_full_match(account_id, '91.{11}')
GROUP BY account_id
