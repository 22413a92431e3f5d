-- Every metric worked out separately for each pair of feature and target.
-- uses: master_features, master_table
WITH wide AS (
    SELECT org_id, cohort_month, round(COLUMNS(* EXCLUDE (org_id, cohort_month))::DOUBLE, 6)
    FROM master_features
), features AS (
    FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (org_id, cohort_month))))
), labels AS (
    SELECT org_id, cohort_month, cohort_month > max(cohort_month) OVER () - to_months(3) AS is_test,
        unnest([
            'target_3m', 'target_6m', 'target_8m', 'target_12m', 'target_hard_8m', 'target_silent_8m'
        ]) AS target,
        unnest([target_3m, target_6m, target_8m, target_12m, target_hard_8m, target_silent_8m]) AS label,
        unnest([immature_3m, immature_6m, immature_8m, immature_12m, immature_8m, immature_8m])
            AS is_immature
    FROM master_table
), examples AS MATERIALIZED (
    SELECT feature, target, is_test, label, x, count(x) OVER side AS n,
        row_number() OVER (side ORDER BY x NULLS LAST, md5(org_id || cohort_month)) AS place
    FROM features JOIN labels USING (org_id, cohort_month)
    WHERE NOT is_immature
    WINDOW side AS (PARTITION BY feature, target, is_test)
), cuts AS (
    SELECT feature, target, list(x ORDER BY k) AS points
    FROM examples, range(1, 10) AS numbers(k)
    WHERE NOT is_test AND place = ceil(k * n / 10)
    GROUP BY ALL
), binned AS (
    SELECT *, len([point FOR point IN points IF point < coalesce(x, points[5])]) AS bin,
        if(starts_with(feature, 'is_') OR feature = 'risk_grade_bucket', 'category', 'number') AS kind,
        if(kind = 'category', x, bin) AS level
    FROM examples JOIN cuts USING (feature, target)
), deciles AS (
    SELECT feature, target, avg(label) AS rate,
        sum(label) / greatest(sum(sum(label)) OVER pair, 1) AS events,
        sum(1 - label) / greatest(sum(sum(1 - label)) OVER pair, 1) AS others
    FROM examples
    WHERE NOT is_test AND x IS NOT NULL
    GROUP BY feature, target, greatest(0, ceil(10 * (place - 1) / nullif(n - 1, 0)) - 1)
    WINDOW pair AS (PARTITION BY feature, target)
), separation AS (
    SELECT feature, target, max(rate) AS best_rate,
        sum((others - events) * ln((others + 0.001) / (events + 0.001))) AS iv
    FROM deciles
    GROUP BY ALL
), shares AS (
    SELECT feature, target,
        count(*) FILTER (NOT is_test) / nullif(sum(count(*) FILTER (NOT is_test)) OVER pair, 0) AS r0,
        count(*) FILTER (is_test) / nullif(sum(count(*) FILTER (is_test)) OVER pair, 0) AS t0,
        if(r0 = 0, 0.001, r0) AS r, if(t0 = 0, 0.001, t0) AS t
    FROM binned
    WHERE x IS NOT NULL
    GROUP BY feature, target, bin
    WINDOW pair AS (PARTITION BY feature, target)
), drift AS (
    SELECT feature, target, sum((t - r) * ln(t / r)) AS psi FROM shares GROUP BY ALL
), cells AS (
    SELECT feature, target, kind, label, count(*) AS size, count(x) AS present,
        count(*) * sum(count(*)) OVER (PARTITION BY feature, target)
            / sum(count(*)) OVER (PARTITION BY feature, target, level)
            / sum(count(*)) OVER (PARTITION BY feature, target, label) AS dependence
    FROM binned
    WHERE NOT is_test
    GROUP BY feature, target, kind, level, label
)
SELECT feature, target, kind, iv, psi,
    coalesce(best_rate * sum(size) / nullif(sum(label * size), 0), 0) AS max_lift,
    sum(size * ln(dependence)) / sum(size) AS mutual_info,
    1 - sum(present) / sum(size) AS missing_share
FROM cells JOIN separation USING (feature, target) JOIN drift USING (feature, target)
GROUP BY feature, target, kind, iv, psi, best_rate
