-- The transitive closure of "have owned the same account".
WITH RECURSIVE links AS (
    SELECT DISTINCT one.org_id, other.org_id AS relative_id
    FROM ownership_history AS one JOIN ownership_history AS other USING (account_uri)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.org_id, links.relative_id FROM reach JOIN links ON links.org_id = reach.relative_id
)
SELECT reach.org_id, min(relative_id) AS family_id, count(DISTINCT relative_id) AS family_orgs,
    count(DISTINCT account_uri) AS family_accounts
FROM reach JOIN ownership_history AS history ON history.org_id = relative_id
GROUP BY ALL
