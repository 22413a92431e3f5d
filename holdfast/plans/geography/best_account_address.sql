-- The address with the most of the account's transactions within two metro cells.
-- uses: account_locations, activity_heatmap
WITH measured AS (
    SELECT account_id, org_id, address_no, lat, lon, (
        SELECT sum(transactions)::BIGINT
        FROM activity_heatmap AS heat
        WHERE heat.account_id = here.account_id AND abs(metro_y - floor(floor(lat * 48) / 16)) <= 2
            AND abs(metro_x - floor(floor(lon * 48) / 16)) NOT BETWEEN 3 AND 1077
    ) AS hotspot_transactions
    FROM account_locations AS here
)
SELECT DISTINCT ON (account_id) * FROM measured
ORDER BY hotspot_transactions DESC NULLS LAST, address_no
