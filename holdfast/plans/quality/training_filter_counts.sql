-- What each filter leaves of the master table, per target.
-- uses: master_table, activity_features
WITH labels AS (
    UNPIVOT master_table ON COLUMNS('^target_') INTO NAME target VALUE label
), judged AS (
    SELECT target, label = 1 AS positive,
        NOT CASE regexp_extract(target, '\d+') WHEN '3' THEN immature_3m WHEN '6' THEN immature_6m
            WHEN '8' THEN immature_8m ELSE immature_12m END AS mature,
        mature AND NOT (is_noise OR is_post_attrition) AS clean,
        clean AND NOT short_history_15m AS usable,
        cohort_month <= max(cohort_month) OVER () - to_months(3) AS early
    FROM labels JOIN activity_features USING (org_id, cohort_month)
)
SELECT target, count(positive) AS all_rows, count(*) FILTER (clean) AS clean_rows,
    count(*) FILTER (usable) AS usable_rows, count(*) FILTER (usable AND positive) AS usable_positives,
    count(*) FILTER (mature AND early) AS train_rows,
    count(*) FILTER (mature AND early AND positive) AS train_positives,
    count(*) FILTER (mature AND NOT early) AS test_rows
FROM (
    SELECT 'target_' || kind || horizon || 'm' AS target
    FROM unnest(['', 'hard_', 'silent_']) AS kinds(kind), unnest([3, 6, 8, 12]) AS horizons(horizon)
) LEFT JOIN judged USING (target)
GROUP BY ALL
