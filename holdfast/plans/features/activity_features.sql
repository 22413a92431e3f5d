-- Regularity of card use and the time since key events.
-- uses: org_month_pairs
SELECT org_id, cohort_month,
    count(*) FILTER (back < 6 AND past.attempts > 0) / 6 AS active_rate_6m,
    count(*) FILTER (back < 12 AND past.attempts > 0) / 12 AS active_rate_12m,
    coalesce(min(back) FILTER (past.attempts > 0), max(back))::INT AS inactive_streak,
    min(age) FILTER (back > 0 AND past.attempts > 0) AS months_since_active,
    min(age) FILTER (back > 0 AND past.case_termination > 0) AS months_since_termination_case,
    months_since_termination_case IS NOT NULL AS had_termination_case,
    count(*) < 6 AS short_history_6m, count(*) < 12 AS short_history_12m,
    count(*) < 15 AS short_history_15m
FROM (SELECT *, date_diff('month', past.cohort_month, cohort_month)::INT AS age FROM org_month_pairs)
GROUP BY org_id, cohort_month
