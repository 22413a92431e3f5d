-- Closed accounts by the later status of their organization.
-- uses: closed_base_accounts, ownership_bridge, reported_status
SELECT coalesce(status, 'Unmapped Entity / Graveyard') AS status, count(*) AS closed_accounts,
    sum(volume) AS volume_lost, sum(revenue) AS revenue_lost
FROM closed_base_accounts
LEFT JOIN ownership_bridge USING (account_id, observed_on)
LEFT JOIN reported_status USING (org_id)
GROUP BY ALL
