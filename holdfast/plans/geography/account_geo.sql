-- Coverage of the best address by the sites at which the account buys in the network.
-- uses: best_account_address, site_distances, site_transactions, footprint_classes
SELECT account_id, org_id, own.footprint AS account_footprint, org.footprint AS org_footprint,
    hotspot_transactions, first(site_id ORDER BY miles, site_id) AS closest_site_id,
    min(miles) AS closest_miles, count(*) FILTER (miles <= 1) AS sites_1mi,
    count(*) FILTER (miles <= 5) AS sites_5mi, count(*) FILTER (miles <= 10) AS sites_10mi,
    count(*) FILTER (miles <= 25) AS sites_25mi
FROM best_account_address JOIN site_distances USING (account_id, address_no)
SEMI JOIN (FROM site_transactions WHERE in_network) AS used USING (account_id, site_id)
LEFT JOIN footprint_classes AS own ON own.owner_kind = 'account' AND own.owner_id = account_id
LEFT JOIN footprint_classes AS org ON org.owner_kind = 'org' AND org.owner_id = org_id
GROUP BY ALL
