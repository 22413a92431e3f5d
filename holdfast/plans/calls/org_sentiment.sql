-- Monthly and three-row sentiment. A list without scores is replaced by one neutral score.
-- uses: unified_calls, org_month_rollup
WITH owned AS (
    SELECT DISTINCT calls.*, call_month AS cohort_month, org_id
    FROM unified_calls AS calls JOIN accounts USING (account_id)
    JOIN ownership_history USING (account_uri)
    WHERE valid_from <= call_month AND (valid_to IS NULL OR valid_to > call_month)
), monthly AS (
    SELECT org_id, cohort_month, count(call_id) AS calls,
        count(*) FILTER (sentiment <= -10) AS poor_calls,
        coalesce(list(sentiment) FILTER (sentiment IS NOT NULL), []) AS scores
    FROM org_month_rollup LEFT JOIN owned USING (org_id, cohort_month)
    GROUP BY ALL
), listed AS (
    SELECT *,
        flatten(list(scores) OVER (PARTITION BY org_id ORDER BY cohort_month ROWS 2 PRECEDING))
            AS gathered,
        if(len(scores) > 0, scores, [20]) AS now, if(len(gathered) > 0, gathered, [20]) AS usual
    FROM monthly
)
SELECT org_id, cohort_month, calls, poor_calls, calls > 0 AS has_contacted,
    (round(100 * list_sum(usual) / len(usual))::BIGINT * 0.01)::DECIMAL(38, 2) AS sentiment_avg_3m,
    (round(
        100 * (list_sum(now) * len(usual) - list_sum(usual) * len(now)) / (len(now) * len(usual))
    )::BIGINT * 0.01)::DECIMAL(38, 2) AS sentiment_delta
FROM listed
