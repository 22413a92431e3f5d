-- Owners at month starts and month ends; before the anchor date, the anchor owner.
-- uses: ownership_anchor
WITH days AS (
    SELECT (DATE '2023-01-01' + to_months(n::INT))::DATE AS observed_on, 'start' AS edge
    FROM range(40) AS months(n)
    UNION ALL
    SELECT last_day(DATE '2023-05-01' + to_months(n::INT)), 'end' FROM range(37) AS months(n)
)
SELECT account_id, observed_on, org_id, edge, true AS backfilled
FROM accounts JOIN ownership_anchor USING (account_uri)
JOIN days ON observed_on < DATE '2026-03-01'
UNION
SELECT account_id, observed_on, org_id, edge, false
FROM accounts JOIN ownership_history USING (account_uri)
JOIN days ON observed_on >= DATE '2026-03-01'
    AND valid_from <= observed_on AND (valid_to IS NULL OR valid_to > observed_on)
