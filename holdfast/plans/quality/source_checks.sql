-- Every source row with the verdict of each check that concerns it.
WITH verdicts(check_name, fails) AS (
    SELECT 'account_number', NOT (contains(account_id, '-') OR length(account_id) IN (10, 13))
    FROM accounts
    UNION ALL
    SELECT 'account_owner', (account_uri IN (SELECT account_uri FROM ownership_history)) IS NOT TRUE
    FROM accounts
    UNION ALL
    SELECT 'ownership_overlap', EXISTS (
        FROM ownership_history AS other
        WHERE other.account_uri = this.account_uri AND other.org_id <> this.org_id
            AND other.valid_from < coalesce(this.valid_to, 'infinity')
            AND coalesce(other.valid_to, 'infinity') > this.valid_from
    )
    FROM ownership_history AS this
    UNION ALL
    SELECT 'activity_repeat',
        count(*) OVER (PARTITION BY account_id, date_trunc('month', activity_month)) > 1
    FROM account_activity
    UNION ALL
    SELECT 'purchase_site', (site_id IN (SELECT site_id FROM fuel_sites)) IS NOT TRUE
    FROM purchase_lines
    UNION ALL
    SELECT 'purchase_day',
        (date_key >= 10000000 AND try_strptime(date_key::TEXT, '%Y%m%d') IS NOT NULL) IS NOT TRUE
    FROM purchase_lines
    UNION ALL
    SELECT 'call_score', score IS NOT NULL AND try_cast(trim(score) AS DECIMAL(38, 6)) IS NULL
    FROM voice_calls
    UNION ALL
    SELECT 'case_account', (account_id IN (SELECT account_id FROM accounts)) IS NOT TRUE
    FROM support_cases
)
SELECT check_name, count(fails) AS checked, count(*) FILTER (fails) AS failed
FROM unnest([
    'account_number', 'account_owner', 'ownership_overlap', 'activity_repeat', 'purchase_site',
    'purchase_day', 'call_score', 'case_account'
]) AS checks(check_name)
LEFT JOIN verdicts USING (check_name)
GROUP BY ALL
