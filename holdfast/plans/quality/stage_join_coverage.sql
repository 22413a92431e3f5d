-- The joins of the panel with the status table, carried out and counted.
-- uses: org_month_rollup, org_status
WITH panel AS (SELECT org_id, last_day(cohort_month) AS month_end FROM org_month_rollup)
SELECT (SELECT count(*) FROM panel) AS feature_rows,
    (SELECT count(*) FROM org_status) AS status_rows,
    (SELECT count(*) FROM panel JOIN org_status USING (org_id)) AS org_pairs,
    (SELECT count(*) FROM panel JOIN org_status USING (org_id, month_end)) AS org_month_pairs,
    (SELECT count(*) FROM panel ANTI JOIN org_status USING (org_id, month_end))
        AS features_without_status,
    (SELECT count(*) FROM org_status ANTI JOIN panel USING (org_id, month_end))
        AS status_without_features
