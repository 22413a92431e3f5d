-- Requests, and distinct cases per reason, for each account and month.
WITH filed AS (
    SELECT account_id, date_trunc('month', created_at)::DATE AS cohort_month, case_id, case_status,
        lower(reason) AS why
    FROM support_cases
    WHERE account_id IS NOT NULL
)
SELECT account_id, cohort_month, count(*) AS requests,
    count(*) FILTER (case_status = 'Closed') AS closed_requests,
    count(DISTINCT case_id) AS cases,
    count(DISTINCT case_id) FILTER (why <> 'termination') AS cases_not_termination,
    count(DISTINCT case_id) FILTER (why = 'customer current') AS case_customer_current,
    count(DISTINCT case_id) FILTER (why = 'account') AS case_account,
    count(DISTINCT case_id) FILTER (why = 'payment billing') AS case_payment_billing,
    count(DISTINCT case_id) FILTER (why = 'online assistance') AS case_online_assistance,
    count(DISTINCT case_id) FILTER (why = 'card maintenance') AS case_card_maintenance,
    count(DISTINCT case_id) FILTER (why = 'fraud') AS case_fraud,
    count(DISTINCT case_id) FILTER (why = 'card declined') AS case_card_declined,
    count(DISTINCT case_id) FILTER (why = 'fee waiver') AS case_fee_waiver,
    count(DISTINCT case_id) FILTER (why = 'junk email') AS case_junk_email,
    count(DISTINCT case_id) FILTER (why = 'payment recovery') AS case_payment_recovery,
    count(DISTINCT case_id) FILTER (why = 'termination') AS case_termination,
    count(DISTINCT case_id) FILTER (why = 'authorization') AS case_authorization,
    count(DISTINCT case_id) FILTER (why = 'application fraud') AS case_application_fraud,
    count(DISTINCT case_id) FILTER (why = 'claims') AS case_claims,
    count(DISTINCT case_id) FILTER (why = 'fees') AS case_fees,
    count(DISTINCT case_id) FILTER (why IN ('dispute', 'disputes')) AS case_dispute,
    count(DISTINCT case_id) FILTER (why IS NULL OR why = 'null') AS case_null,
    count(DISTINCT case_id) FILTER (contains(why, 'pump')) AS case_pump,
    count(DISTINCT case_id) FILTER (NOT contains(why, 'pump') AND why NOT IN (
        'customer current', 'account', 'payment billing', 'online assistance', 'card maintenance',
        'fraud', 'card declined', 'fee waiver', 'junk email', 'payment recovery', 'termination',
        'authorization', 'application fraud', 'claims', 'fees', 'dispute', 'disputes', 'null'
    )) AS case_other
FROM filed
GROUP BY ALL
