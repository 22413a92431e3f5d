-- Every usable point of an address in order of trust, checked against the postal centroid.
WITH listed AS (
    SELECT account_id, generate_subscripts(addresses, 1)::INT AS address_no,
        current_org_id AS org_id, unnest(addresses) AS a
    FROM accounts
    WHERE is_active AND platform IN ('CORE', 'LEGACY') AND current_org_id IS NOT NULL
), usable AS (
    SELECT account_id, address_no, org_id, points.*
    FROM listed, LATERAL (
        VALUES (1, 'account', a.account_lat, a.account_lon),
            (2, 'secondary', if(a.secondary_lat < 0, a.secondary_lon, a.secondary_lat),
                if(a.secondary_lon > 0, a.secondary_lat, a.secondary_lon)),
            (3, 'org', a.org_lat, a.org_lon),
            (4, 'centroid', a.centroid_lat, a.centroid_lon)
    ) AS points(trust, origin, lat, lon)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
        AND (origin <> 'secondary' OR a.secondary_lat + a.secondary_lon <> 0)
), picked AS (
    SELECT account_id, address_no, org_id, arg_min(struct_pack(lat, lon, origin), trust) AS p,
        first(struct_pack(lat, lon, origin)) FILTER (origin = 'centroid') AS c
    FROM usable
    GROUP BY ALL
)
SELECT account_id, address_no, org_id,
    unnest(if(
        2 * 6371008.8 / 1609.34 * asin(sqrt(
            sin(radians(c.lat - p.lat) / 2) ** 2
            + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - p.lon) / 2) ** 2
        )) > 40, c, p
    ))
FROM picked
