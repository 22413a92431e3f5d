-- Losses for every report date, basis and card range, and their totals.
-- uses: partial_vs_complete_churn, card_ranges
WITH lines AS (
    FROM (VALUES (DATE '2026-02-28'), (DATE '2026-04-30')) AS dates(report_date),
        (VALUES ('account'), ('org')) AS bases(basis),
        (SELECT card_range, range_no FROM card_ranges UNION ALL SELECT 'Total', 11) AS ranges
)
SELECT lines.report_date, basis, card_range, range_no, coalesce(sum(lost.revenue), 0) AS revenue,
    sum(if(churn_class = 'complete', lost.revenue, 0)) AS complete_revenue,
    sum(if(churn_class = 'partial', lost.revenue, 0)) AS partial_revenue,
    if(sum(lost.revenue) > 0, 100 * partial_revenue / sum(lost.revenue), 0) AS partial_revenue_pct,
    coalesce(sum(lost.volume), 0) AS volume,
    sum(if(churn_class = 'complete', lost.volume, 0)) AS complete_volume,
    sum(if(churn_class = 'partial', lost.volume, 0)) AS partial_volume,
    if(sum(lost.volume) > 0, 100 * partial_volume / sum(lost.volume), 0) AS partial_volume_pct
FROM lines LEFT JOIN partial_vs_complete_churn AS lost ON lost.report_date = lines.report_date
    AND card_range IN ('Total', if(basis = 'org', org_card_range, account_card_range))
GROUP BY lines.report_date, basis, card_range, range_no
