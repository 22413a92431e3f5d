-- Transactions and sites per account and fine cell.
-- uses: site_transactions, indexed_sites
SELECT account_id, cell_y, cell_x, metro_y, metro_x, sum(transactions)::BIGINT AS transactions,
    count(DISTINCT site_id) AS site_count
FROM site_transactions JOIN indexed_sites USING (site_id)
GROUP BY ALL
