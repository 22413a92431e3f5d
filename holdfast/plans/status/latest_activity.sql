-- Each account's latest activity row, with placeholder closing dates as null.
WITH cleaned AS (
    SELECT account_id, activity_month, loaded_on,
        CASE WHEN year(closed_date) < 3000 THEN closed_date END AS closed_date, attrition_type
    FROM account_activity
)
SELECT DISTINCT ON (account_id) *
FROM cleaned
ORDER BY activity_month DESC, loaded_on DESC, closed_date DESC NULLS LAST,
    attrition_type DESC NULLS LAST
