-- Organizations in the first month of each losing status.
-- uses: org_status
WITH first_months AS (
    SELECT DISTINCT ON (org_id, status) *
    FROM org_status
    WHERE regexp_matches(status, 'Flip|Risk|Hard|Silent')
    ORDER BY month_end
)
SELECT date_trunc('month', month_end)::DATE AS event_month,
    count(*) FILTER (contains(status, 'Flip')) AS flips,
    count(*) FILTER (contains(status, 'Risk')) AS involuntary,
    count(*) FILTER (contains(status, 'Hard')) AS hard_closes,
    count(*) FILTER (contains(status, 'Silent')) AS silent
FROM first_months
WHERE month_end BETWEEN DATE '2024-05-01' AND DATE '2026-04-30'
GROUP BY ALL
