-- Each panel row against all status rows of its organization, `ahead` months later.
-- uses: org_month_rollup, org_status
WITH paired AS (
    SELECT org_id, cohort_month, volume, status, flip_date, attrition_date, open_accounts,
        date_diff('month', cohort_month, month_end) AS ahead
    FROM org_month_rollup LEFT JOIN org_status USING (org_id)
), summary AS (
    SELECT org_id, cohort_month, volume,
        max(COLUMNS(['status', 'flip_date', 'attrition_date', 'open_accounts'])) FILTER (ahead = 0),
        coalesce(min(ahead) FILTER (ahead > 0 AND contains(paired.status, 'Hard')), 99) AS hard,
        coalesce(min(ahead) FILTER (ahead > 0 AND contains(paired.status, 'Silent')), 99) AS silent,
        min(paired.attrition_date) AS first_loss,
        date_diff('month', cohort_month, DATE '2026-05-01') AS age
    FROM paired
    GROUP BY org_id, cohort_month, volume
)
SELECT * EXCLUDE (hard, silent, first_loss, age), contains(status, ': Voluntary') AS is_event,
    (least(hard, silent) <= 3)::INT AS target_3m, (least(hard, silent) <= 6)::INT AS target_6m,
    (least(hard, silent) <= 8)::INT AS target_8m, (least(hard, silent) <= 12)::INT AS target_12m,
    (hard <= 3)::INT AS target_hard_3m, (hard <= 6)::INT AS target_hard_6m,
    (hard <= 8)::INT AS target_hard_8m, (hard <= 12)::INT AS target_hard_12m,
    (silent <= 3)::INT AS target_silent_3m, (silent <= 6)::INT AS target_silent_6m,
    (silent <= 8)::INT AS target_silent_8m, (silent <= 12)::INT AS target_silent_12m,
    regexp_matches(status, 'Risk|Graveyard|Flip') IS TRUE AS is_noise,
    (cohort_month > first_loss) IS TRUE AS is_post_attrition,
    age < 3 AS immature_3m, age < 6 AS immature_6m, age < 8 AS immature_8m, age < 12 AS immature_12m
FROM summary
