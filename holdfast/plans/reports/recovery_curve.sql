-- Every drop to zero against every later month with volume.
-- uses: org_month_rollup
WITH drops AS (
    SELECT org_id, cohort_month AS dropped
    FROM org_month_rollup
    QUALIFY volume = 0 AND lag(volume) OVER (PARTITION BY org_id ORDER BY cohort_month) > 0
), waits AS (
    SELECT org_id, dropped, date_diff('month', dropped, cohort_month) AS wait
    FROM drops JOIN org_month_rollup USING (org_id)
    WHERE volume > 0
)
SELECT k::INT AS months_since_drop, count(DISTINCT (org_id, dropped)) AS drops,
    count(DISTINCT org_id) FILTER (wait = k) AS recovered_orgs,
    recovered_orgs / drops AS recovery_rate,
    count(DISTINCT (org_id, dropped)) FILTER (wait BETWEEN 1 AND k) / drops AS cumulative_rate
FROM waits, range(1, 7) AS months(k)
GROUP BY k
