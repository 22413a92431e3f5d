-- The owner on the anchor date, else the first one after it, else the last one before.
WITH placed AS (
    SELECT *,
        CASE WHEN valid_from > TIMESTAMP '2026-03-01' THEN 'later'
             WHEN valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-01' THEN 'current'
             ELSE 'earlier' END AS basis
    FROM ownership_history
)
SELECT account_uri, org_id, basis
FROM placed
QUALIFY row_number() OVER (
    PARTITION BY account_uri
    ORDER BY list_position(['current', 'later', 'earlier'], basis),
        CASE WHEN basis = 'later' THEN valid_from END, valid_to DESC NULLS FIRST, org_id
) = 1
