-- Weight of evidence per decile for a closure within eight months.
-- uses: feature_deciles
WITH counts AS (
    SELECT feature, decile,
        count(*) FILTER (date_diff('month', cohort_month, closed_date) BETWEEN 0 AND 7) AS event_count,
        count(*) - event_count AS non_event_count
    FROM feature_deciles LEFT JOIN accounts USING (account_id)
    GROUP BY feature, decile
), shares AS (
    SELECT *, event_count / greatest(sum(event_count) OVER (PARTITION BY feature), 1) AS e,
        non_event_count / greatest(sum(non_event_count) OVER (PARTITION BY feature), 1) AS n,
        ln((n + 0.001) / (e + 0.001)) AS woe
    FROM counts
)
SELECT * EXCLUDE (e, n), sum((n - e) * woe) OVER (PARTITION BY feature) AS iv
FROM shares
