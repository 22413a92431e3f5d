-- Every label of April's run beside the same label of May's.
-- uses: known_activity, known_receivables, earlier_master_table, master_table
WITH april AS (
    UNPIVOT (
        SELECT org_id, cohort_month, COLUMNS('^(target_|is_noise|is_post_attrition)')::INT
        FROM earlier_master_table WHERE cohort_month < DATE '2026-04-01'
    ) ON COLUMNS(* EXCLUDE (org_id, cohort_month)) INTO NAME label VALUE was
), may AS (
    UNPIVOT (SELECT org_id, cohort_month, COLUMNS('^(target_|is_noise|is_post_attrition)')::INT FROM master_table)
    ON COLUMNS(* EXCLUDE (org_id, cohort_month)) INTO NAME label VALUE became
)
SELECT cohort_month, label,
    date_diff('month', cohort_month, DATE '2026-04-01') >= coalesce(try_cast(regexp_extract(label, '\d+') AS INT), 1)
        AS was_final,
    count(was + became) AS compared,
    count(*) FILTER (was IS NULL) AS added, count(*) FILTER (became IS NULL) AS removed,
    count(*) FILTER (was < became) AS raised, count(*) FILTER (was > became) AS lowered
FROM april FULL JOIN may USING (org_id, cohort_month, label)
GROUP BY ALL
