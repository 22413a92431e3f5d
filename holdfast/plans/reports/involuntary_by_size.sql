-- The involuntary part of the closed accounts per card range.
-- uses: closed_base_accounts, card_ranges
SELECT card_range, count(*) FILTER (forced) AS involuntary_accounts,
    sum(if(forced, volume, 0)) AS involuntary_volume, sum(if(forced, revenue, 0)) AS involuntary_revenue
FROM (SELECT *, max_attrition_type = 'Involuntary' AS forced FROM closed_base_accounts)
JOIN card_ranges ON coalesce(outstanding_cards, 0) BETWEEN fewest AND most
GROUP BY ALL
