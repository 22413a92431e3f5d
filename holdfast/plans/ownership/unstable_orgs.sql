-- Every distinct period against all other periods of its account.
WITH periods AS (
    SELECT DISTINCT * REPLACE (coalesce(valid_to, 'infinity') AS valid_to) FROM ownership_history
), judged AS (
    SELECT this.org_id,
        this.valid_from < this.valid_to AND this.valid_from > max(other.valid_to) FILTER (
            other.org_id = this.org_id AND other.valid_from < least(other.valid_to, this.valid_from)
        ) AS is_return,
        bool_or(
            other.org_id <> this.org_id AND other.valid_from < this.valid_to
            AND other.valid_to > this.valid_from
        ) AS is_contested
    FROM periods AS this JOIN periods AS other USING (account_uri)
    GROUP BY account_uri, this.org_id, this.valid_from, this.valid_to
)
SELECT org_id, count(*) FILTER (is_return) AS returns,
    count(*) FILTER (is_contested) AS contested_periods
FROM judged
WHERE is_return OR is_contested
GROUP BY org_id
