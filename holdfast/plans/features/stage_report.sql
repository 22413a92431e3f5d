-- The size of each stage table. The last four share the rows of the rollup.
-- uses: org_status, account_months, org_month_rollup
WITH stage_rows(stage_no, stage, id, month) AS (
    SELECT 1, 'build_org_status', org_id, month_end FROM org_status
    UNION ALL
    SELECT 2, 'build_account_months', account_id, cohort_month FROM account_months
    UNION ALL
    SELECT stages.*, org_id, cohort_month
    FROM org_month_rollup, (
        VALUES (3, 'build_org_months'), (4, 'build_org_sentiment'), (5, 'build_master_table'),
            (6, 'build_model_features')
    ) AS stages
)
SELECT stage_no, stage, count(*) AS row_count, count(DISTINCT id) AS id_count,
    min(month) AS first_month, max(month) AS last_month
FROM stage_rows
GROUP BY ALL
