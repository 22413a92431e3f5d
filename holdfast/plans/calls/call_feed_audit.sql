-- Every call under the first reason for which it misses the call history, and that history's routing loops.
-- uses: unified_calls
WITH history AS (
    SELECT DISTINCT call_id, feed, call_seconds FROM unified_calls
), judged AS (
    SELECT call_id, feed, call_seconds, count(*) AS records,
        coalesce(strftime(if(feed = 'new', created_at, started_at), '%Y-%m'), 'Unknown') AS period,
        CASE WHEN (feed = 'old' AND started_at < TIMESTAMP '2025-11-01'
                 OR feed = 'new' AND created_at >= TIMESTAMP '2025-11-01') IS NOT TRUE THEN 'wrong_era'
             WHEN feed = 'new' AND contains(queue_name, 'FLEET') IS NOT TRUE THEN 'other_queue'
             WHEN score IS NULL THEN 'unscored'
             WHEN (if(feed = 'old', duration_seconds, date_diff('second', started_at, ended_at)) >= 60) IS NOT TRUE
                 THEN 'too_short'
             WHEN call_seconds IS NULL THEN 'unlinked'
             ELSE 'kept' END AS outcome
    FROM voice_calls LEFT JOIN history USING (call_id, feed)
    GROUP BY ALL
), counted AS (
    SELECT feed, period, sum(records)::BIGINT AS records, count(DISTINCT call_id) AS calls,
        count(*) FILTER (outcome = 'wrong_era') AS wrong_era,
        count(*) FILTER (outcome = 'other_queue') AS other_queue,
        count(*) FILTER (outcome = 'unscored') AS unscored,
        count(*) FILTER (outcome = 'too_short') AS too_short,
        count(*) FILTER (outcome = 'unlinked') AS unlinked,
        count(*) FILTER (outcome = 'kept') AS kept,
        avg(call_seconds / 60) AS mean_minutes
    FROM judged
    GROUP BY feed, period
), loops AS (
    SELECT feed, period, count(*) AS loop_accounts, sum(calls - 30)::BIGINT AS excess_calls
    FROM (
        SELECT feed, strftime(call_month, '%Y-%m') AS period, account_id, count(*) AS calls
        FROM unified_calls
        GROUP BY ALL
    )
    WHERE calls > 30
    GROUP BY feed, period
)
SELECT counted.*, coalesce(loop_accounts, 0) AS loop_accounts, coalesce(excess_calls, 0) AS excess_calls
FROM counted LEFT JOIN loops USING (feed, period)
