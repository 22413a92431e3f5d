-- Every authorization counts once for each owner of its moment, or once as unmapped.
WITH attempts AS MATERIALIZED (
    SELECT row_number() OVER () AS attempt, * FROM card_authorizations
), owned AS (
    SELECT DISTINCT attempts.*, coalesce(org_id, 'UNMAPPED') AS org_id
    FROM attempts
    LEFT JOIN accounts USING (account_id)
    LEFT JOIN ownership_history AS history ON history.account_uri = accounts.account_uri
        AND valid_from <= occurred_at AND coalesce(valid_to, 'infinity') > occurred_at
)
SELECT org_id, date_trunc('month', occurred_at)::DATE AS cohort_month, count(*) AS attempts,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (result_code NOT IN ('APPROVED', 'APPROVED_PARTIAL_AMOUNT')) AS declines
FROM owned
GROUP BY ALL
