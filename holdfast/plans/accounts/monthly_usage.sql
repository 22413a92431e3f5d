-- Usage per account and month; the network split is a difference of sums.
SELECT account_id, date_trunc('month', activity_month)::DATE AS cohort_month,
    sum(a.volume) AS volume, sum(a.in_network_volume) AS in_network_volume,
    sum(a.volume) - sum(a.in_network_volume) AS out_network_volume,
    sum(fuel_spend) AS fuel_spend, sum(a.gross_spend) AS gross_spend,
    sum(a.gross_spend) - sum(a.out_network_spend) AS in_network_spend,
    sum(a.out_network_spend) AS out_network_spend, sum(transactions)::BIGINT AS transactions,
    max(active_cards) AS active_cards, max(outstanding_cards) AS outstanding_cards
FROM account_activity AS a
GROUP BY ALL
