-- The combinations of flags and targets that occur.
-- uses: master_table
SELECT is_noise, is_post_attrition, immature_6m, immature_8m, immature_12m, target_6m, target_8m,
    target_12m, target_hard_8m, target_silent_8m, count(*) AS row_count,
    count(DISTINCT org_id) AS org_count, min(cohort_month) AS first_month,
    max(cohort_month) AS last_month
FROM master_table
GROUP BY ALL
