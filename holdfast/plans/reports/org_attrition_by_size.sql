-- Own-brand organizations of April 2025 by their status a year later.
-- uses: org_month_rollup, reported_status, card_ranges
WITH base AS (
    SELECT *, contains(status, ': Voluntary') AS chosen, contains(status, 'Risk') AS forced
    FROM org_month_rollup LEFT JOIN reported_status USING (org_id)
    WHERE cohort_month = DATE '2025-04-01' AND is_own_brand
)
SELECT card_range, range_no, count(*) AS base_orgs,
    count(*) FILTER (chosen) AS voluntary_orgs, sum(if(chosen, revenue, 0)) AS voluntary_revenue,
    sum(if(chosen, volume, 0)) AS voluntary_volume,
    count(*) FILTER (forced) AS involuntary_orgs, sum(if(forced, revenue, 0)) AS involuntary_revenue,
    sum(if(forced, volume, 0)) AS involuntary_volume
FROM base JOIN card_ranges ON coalesce(outstanding_cards, 0) BETWEEN fewest AND most
GROUP BY ALL
