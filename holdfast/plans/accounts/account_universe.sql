-- The accounts in scope and their flags.
SELECT account_id, open_date,
    CASE WHEN year(accounts.closed_date) < 3000 THEN accounts.closed_date END AS closed_date,
    year(open_date)::INT AS acquisition_year, month(open_date)::INT AS acquisition_month,
    (lower(partner[1:5]) = 'house') IS TRUE AS is_own_brand,
    (class_code = 'V' AND national_id <> account_id) IS TRUE AS is_vip,
    is_government IS NOT FALSE AS is_government,
    (industry_code[1:2] IN ('11', '21', '23', '31', '32', '33', '42', '48', '49')) IS TRUE
        AS is_trucking
FROM accounts
WHERE year(open_date) >= 1980 AND (year(accounts.closed_date) < 2023) IS NOT TRUE
