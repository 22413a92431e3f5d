-- One readable location per current in-network site, with its grid cells.
WITH parsed AS (
    SELECT site_id, try_cast(trim(lat) AS DOUBLE) AS lat, try_cast(trim(lon) AS DOUBLE) AS lon
    FROM fuel_sites
    WHERE is_current AND in_network
)
SELECT DISTINCT ON (site_id) *, floor(lat * 48)::INT AS cell_y, floor(lon * 48)::INT AS cell_x,
    floor(cell_y / 16)::INT AS metro_y, floor(cell_x / 16)::INT AS metro_x
FROM parsed
WHERE abs(lat) <= 90 AND abs(lon) <= 180
ORDER BY lat, lon
