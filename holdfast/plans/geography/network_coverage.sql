-- The closest site and the site counts of every address.
-- uses: account_locations, site_distances
SELECT account_id, address_no, first(site_id ORDER BY miles, site_id) AS closest_site_id,
    min(miles) AS closest_miles, count(*) FILTER (miles <= 1) AS sites_1mi,
    count(*) FILTER (miles <= 5) AS sites_5mi, count(*) FILTER (miles <= 10) AS sites_10mi,
    count(*) FILTER (miles <= 25) AS sites_25mi
FROM account_locations LEFT JOIN site_distances USING (account_id, address_no)
GROUP BY ALL
