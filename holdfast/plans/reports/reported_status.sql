-- The statuses of the report month.
-- uses: master_table
SELECT org_id, status FROM master_table WHERE cohort_month = DATE '2026-04-01'
