-- The status of every organization in every complete month.
-- uses: org_status_rollup, silent_attrition_flags
WITH classified AS (
    SELECT *,
        CASE WHEN conversion_close OR (month_end - last_closed_date <= 120 AND open_accounts > 0
                 AND NOT (is_silent OR involuntary_close)) THEN 'Event: Flip/Conversion'
             WHEN credit_risk OR involuntary_close THEN 'Event: Risk/Involuntary'
             WHEN open_accounts > 0 THEN if(is_silent, 'State: Voluntary (Silent)', 'Healthy')
             WHEN month_end - last_closed_date <= 30 THEN 'Event: Voluntary (Hard Close)'
             ELSE 'Inactive (Graveyard)' END AS status
    FROM org_status_rollup JOIN silent_attrition_flags USING (org_id, month_end, volume)
    WHERE month_end < DATE '2026-05-01'
)
SELECT org_id, month_end, account_count, open_accounts, status,
    CASE WHEN contains(status, 'Flip') THEN last_closed_date END AS flip_date,
    CASE WHEN contains(status, 'Risk') OR contains(status, 'Hard') THEN last_closed_date
         WHEN contains(status, 'Silent') THEN month_end END AS attrition_date
FROM classified
