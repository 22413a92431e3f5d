-- Each phone system's calls for its side of the cutover, with their fleet accounts.
WITH linked AS (
    SELECT call_id, feed, account_id, started_at AS counted_at, started_at, score,
        duration_seconds AS call_seconds
    FROM voice_calls JOIN support_cases USING (case_id)
    WHERE feed = 'old' AND started_at < TIMESTAMP '2025-11-01'
    UNION
    SELECT call_id, feed, account_id, calls.created_at, started_at, score,
        epoch(date_trunc('second', ended_at) - date_trunc('second', started_at))::BIGINT
    FROM voice_calls AS calls JOIN support_cases USING (crm_account_id)
    WHERE feed = 'new' AND calls.created_at >= TIMESTAMP '2025-11-01'
        AND contains(queue_name, 'FLEET')
)
SELECT call_id, feed, account_id, date_trunc('month', counted_at)::DATE AS call_month, started_at,
    call_seconds, try_cast(trim(score) AS DECIMAL(18, 0))::BIGINT AS sentiment,
    CASE WHEN sentiment > 50 THEN 'Excellent / Good'
         WHEN sentiment > 20 THEN 'Neutral-High'
         WHEN sentiment > -10 THEN 'Neutral-Low'
         WHEN sentiment <= -10 THEN 'High Risk / Poor' END AS sentiment_tier
FROM linked
WHERE score IS NOT NULL AND call_seconds >= 60 AND regexp_full_match(account_id, '91.{11}')
