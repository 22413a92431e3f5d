-- The latest closure state beside the column-wise maxima.
-- uses: latest_activity
WITH maxima AS (
    SELECT account_id, max(closed_date) FILTER (year(closed_date) < 3000) AS max_closed_date,
        max(attrition_type) AS max_attrition_type, max(program_id) AS program_id
    FROM account_activity
    GROUP BY account_id
)
SELECT account_id, activity_month AS last_month, closed_date, attrition_type, max_closed_date,
    max_attrition_type, program_id
FROM latest_activity JOIN maxima USING (account_id)
