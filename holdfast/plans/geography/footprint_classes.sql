-- The smallest cell size at which one cell holds four fifths of an owner's transactions.
-- uses: activity_heatmap, account_locations
WITH owned AS (
    SELECT 'account' AS owner_kind, account_id AS owner_id, * FROM activity_heatmap
    UNION
    SELECT 'org', org_id, heat.* FROM activity_heatmap AS heat JOIN account_locations USING (account_id)
), gathered AS (
    SELECT *,
        sum(transactions) OVER (
            PARTITION BY owner_kind, owner_id, floor(cell_y / 16), floor(cell_x / 16)) AS metro,
        sum(transactions) OVER (
            PARTITION BY owner_kind, owner_id, floor(cell_y / 48), floor(cell_x / 48)) AS large,
        sum(transactions) OVER (
            PARTITION BY owner_kind, owner_id, floor(cell_y / 144), floor(cell_x / 144)) AS region
    FROM owned
)
SELECT owner_kind, owner_id, sum(gathered.transactions)::BIGINT AS transactions,
    CASE WHEN 5 * max(metro) >= 4 * sum(gathered.transactions) THEN '1 - Metro'
         WHEN 5 * max(large) >= 4 * sum(gathered.transactions) THEN '2 - Large Metro'
         WHEN 5 * max(region) >= 4 * sum(gathered.transactions) THEN '3 - State / Regional'
         ELSE '4 - National' END AS footprint
FROM gathered
GROUP BY owner_kind, owner_id
