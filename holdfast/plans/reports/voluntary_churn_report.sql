-- The year to April 2026 without involuntary and converted accounts, banded by active cards.
-- uses: account_months, account_closures, ownership_bridge, card_ranges
WITH covered AS (
    SELECT org_id, cohort_month, max_closed_date, volume, revenue, active_cards AS cards,
        if(org_id IS NULL, cards, sum(active_cards) OVER (PARTITION BY org_id, cohort_month))
            AS org_cards
    FROM account_months LEFT JOIN account_closures USING (account_id)
    LEFT JOIN (SELECT *, observed_on AS cohort_month FROM ownership_bridge) AS owners
        USING (account_id, cohort_month)
    WHERE is_own_brand AND (max_attrition_type IN ('Involuntary', 'Conversion')) IS NOT TRUE
), lost AS (
    SELECT *, EXISTS (
        FROM covered AS kept
        WHERE kept.org_id = base.org_id AND kept.cohort_month = DATE '2026-04-01'
            AND (kept.max_closed_date <= DATE '2026-04-30') IS NOT TRUE
    ) AS stays
    FROM covered AS base
    WHERE cohort_month = DATE '2025-04-01'
        AND max_closed_date BETWEEN DATE '2025-05-01' AND DATE '2026-04-30'
), lines AS (
    FROM (VALUES ('account'), ('org')) AS bases(basis),
        (FROM card_ranges UNION ALL SELECT 'Total', 11, -1e19, 1e19) AS ranges
), totals AS (
    SELECT basis, card_range, range_no,
        coalesce(sum(revenue), 0) AS dollars, sum(if(stays, revenue, 0)) AS partial_dollars,
        coalesce(sum(volume), 0) AS gallons, sum(if(stays, volume, 0)) AS partial_gallons
    FROM lines
    LEFT JOIN lost ON coalesce(if(basis = 'org', org_cards, cards), 0) BETWEEN fewest AND most
    GROUP BY ALL
)
SELECT DATE '2026-04-30' AS report_date, basis, card_range, range_no,
    format('${:,.2f}', dollars::DOUBLE) AS revenue,
    format('${:,.2f}', (dollars - partial_dollars)::DOUBLE) AS complete_revenue,
    format('${:,.2f}', partial_dollars::DOUBLE) AS partial_revenue,
    format('{:,.1f}%', if(dollars > 0, 100 * partial_dollars / dollars, 0)) AS partial_revenue_pct,
    format('{:,}', round_even(gallons, 0)::BIGINT) AS volume,
    format('{:,}', round_even(gallons - partial_gallons, 0)::BIGINT) AS complete_volume,
    format('{:,}', round_even(partial_gallons, 0)::BIGINT) AS partial_volume,
    format('{:,.1f}%', if(gallons > 0, 100 * partial_gallons / gallons, 0)) AS partial_volume_pct
FROM totals
