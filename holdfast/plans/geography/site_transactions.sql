-- Distinct fuel transactions of the last six complete months at indexed sites.
-- uses: indexed_sites
SELECT account_id, card_id, partner, site_id, (in_network_volume <> 0) IS TRUE AS in_network,
    count(DISTINCT transaction_id) AS transactions
FROM purchase_lines SEMI JOIN indexed_sites USING (site_id)
WHERE posted_date BETWEEN DATE '2025-11-01' AND DATE '2026-04-30' AND volume <> 0
GROUP BY ALL
