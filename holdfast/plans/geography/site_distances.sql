-- Every address against every site, keeping the pairs within 100 miles.
-- uses: account_locations, indexed_sites
SELECT account_id, address_no, site_id,
    2 * 6371008.8 / 1609.34 * asin(least(1, sqrt(
        sin(radians(s.lat - p.lat) / 2) ** 2
        + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2
    ))) AS miles
FROM account_locations AS p, indexed_sites AS s
WHERE miles <= 100
