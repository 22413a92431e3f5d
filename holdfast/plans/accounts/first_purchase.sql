-- The earliest real day on which an account bought fuel.
WITH bought AS (
    SELECT account_id, min(try_strptime(date_key::TEXT, '%Y%m%d'))::DATE AS first_purchase_date
    FROM purchase_lines
    WHERE volume > 0 AND date_key BETWEEN 10000000 AND 99999999
    GROUP BY ALL
)
SELECT account_id, first_purchase_date,
    (first_purchase_date - open_date)::INT AS days_to_first_purchase
FROM bought LEFT JOIN accounts USING (account_id)
WHERE first_purchase_date IS NOT NULL
