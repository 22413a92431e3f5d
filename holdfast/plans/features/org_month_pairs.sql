-- Every rollup row (now) with itself and each earlier row (past) of its organization.
-- uses: org_month_rollup
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY cohort_month) AS place,
        transactions + declines AS attempts, total_fees / nullif(revenue, 0) AS fee_share
    FROM org_month_rollup
)
SELECT now.org_id, now.cohort_month, now.place - past.place AS back, now, past
FROM numbered AS now JOIN numbered AS past ON past.org_id = now.org_id AND past.place <= now.place
