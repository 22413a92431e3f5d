-- Losses per size segment and in total, with their report texts.
-- uses: partial_vs_complete_churn, card_ranges
WITH lines AS (
    SELECT report_date, account_id, revenue, volume,
        CASE WHEN fewest > 250 THEN 'Large' WHEN fewest > 25 THEN 'Medium' WHEN fewest > 4 THEN 'Small'
             WHEN fewest > 0 THEN 'Micro' ELSE 'Null/Other' END AS segment
    FROM partial_vs_complete_churn JOIN card_ranges ON card_range = org_card_range
    UNION ALL
    SELECT report_date, account_id, revenue, volume, 'Total'
    FROM (VALUES (DATE '2026-02-28'), (DATE '2026-04-30')) AS dates(report_date)
    LEFT JOIN partial_vs_complete_churn USING (report_date)
), totals AS (
    SELECT report_date, segment, count(account_id) AS closed_accounts,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(volume), 0) AS volume
    FROM lines
    GROUP BY report_date, segment
)
SELECT *, format('${:,.2f}', revenue::DOUBLE) AS revenue_text,
    format('{:,}', round_even(volume, 0)::BIGINT) AS volume_text
FROM totals
