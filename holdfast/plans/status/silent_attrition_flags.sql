-- The silent rules on each organization's lists of volumes and limits so far; [-1] is this row.
-- uses: org_status_rollup
WITH histories AS (
    SELECT *, list(volume) OVER org AS volumes, list(credit_limit) OVER org AS limits,
        max(max_tenure) OVER org AS tenure,
        list(volume) OVER (org ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent,
        max(volume) OVER (org ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS future_max_volume
    FROM org_status_rollup
    WINDOW org AS (PARTITION BY org_id ORDER BY month_end)
)
SELECT org_id, month_end, volume, coalesce(list_avg(recent), 0) AS recent_mean, future_max_volume,
    CASE WHEN month_end >= DATE '2026-03-01' AND len(volumes) < 6 THEN false
         WHEN tenure < 6 OR future_max_volume > 5 THEN false
         WHEN list_distinct(list_reverse(volumes)[1:6]) = [0] THEN true
         WHEN list_reverse(volumes)[1:3] = [0, 0, 0] AND volumes[-4] > 0
             AND credit_limit <= limits[-4] THEN true
         ELSE (list_sum(recent) > 0 AND 2 * len(recent) * volume <= list_sum(recent)
             AND volumes[-13] > 0 AND 2 * volume <= volumes[-13]
             AND credit_limit <= limits[-2]) IS TRUE
    END AS is_silent
FROM histories
