-- Revenue per account and month, and the part of it in each category.
WITH lines AS (
    SELECT account_id, date_trunc('month', revenue_date)::DATE AS cohort_month,
        coalesce(lower(category), '') AS words, coalesce(amount, 0) AS amount
    FROM revenue_lines
)
SELECT account_id, cohort_month, sum(amount) AS revenue,
    sum(amount * contains(words, 'late fees')::INT) AS late_fees,
    sum(amount * contains(words, 'service fee')::INT) AS service_fee,
    sum(amount * contains(words, 'delivery fee')::INT) AS delivery_fee,
    sum(amount * contains(words, 'other card fee')::INT) AS other_card_fee,
    sum(amount * contains(words, 'reactivation fee')::INT) AS reactivation_fee,
    sum(amount * contains(words, 'rebate')::INT) AS rebate,
    sum(amount * contains(words, 'network fuel')::INT) AS network_fuel,
    sum(amount * contains(words, 'interest')::INT) AS interest,
    sum(amount * contains(words, 'revenue share')::INT) AS revenue_share,
    sum(amount * contains(words, 'program fee')::INT) AS program_fee,
    sum(amount * contains(words, 'discount revenue')::INT) AS discount_revenue,
    late_fees + service_fee + delivery_fee + other_card_fee + reactivation_fee AS total_fees
FROM lines
GROUP BY account_id, cohort_month
