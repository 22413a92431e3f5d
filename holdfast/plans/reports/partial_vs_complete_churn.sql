-- Accounts closed within the year before each report date, and whether their owner remains.
-- uses: account_universe, account_closures, ownership_bridge, monthly_usage
-- uses: monthly_revenue_and_fees, card_ranges
WITH dated AS (
    SELECT account_id, open_date, max_closed_date, dates.*
    FROM account_universe LEFT JOIN account_closures USING (account_id), (
        VALUES (DATE '2026-02-28', DATE '2025-02-28', DATE '2025-02-01'),
            (DATE '2026-04-30', DATE '2025-04-30', DATE '2025-04-01')
    ) AS dates(report_date, base_date, cohort_month)
    WHERE is_own_brand
), staying AS (
    SELECT DISTINCT report_date, org_id, 'partial' AS churn_class
    FROM dated JOIN ownership_bridge USING (account_id)
    WHERE observed_on = date_trunc('month', report_date) AND open_date <= report_date
        AND (max_closed_date IS NULL OR max_closed_date > report_date)
), base AS (
    SELECT dated.*, org_id, volume, revenue, outstanding_cards AS cards,
        if(org_id IS NULL, cards, sum(outstanding_cards) OVER (PARTITION BY report_date, org_id))
            AS org_cards
    FROM dated
    LEFT JOIN (SELECT *, observed_on AS cohort_month FROM ownership_bridge) AS owners
        USING (account_id, cohort_month)
    LEFT JOIN monthly_usage USING (account_id, cohort_month)
    LEFT JOIN monthly_revenue_and_fees USING (account_id, cohort_month)
    WHERE open_date <= base_date
)
SELECT report_date, account_id, coalesce(org_id, 'UNMAPPED') AS org_id,
    coalesce(churn_class, 'complete') AS churn_class, coalesce(volume, 0) AS volume,
    coalesce(revenue, 0) AS revenue, own.card_range AS account_card_range,
    org.card_range AS org_card_range
FROM base LEFT JOIN staying USING (report_date, org_id)
JOIN card_ranges AS own ON coalesce(cards, 0) BETWEEN own.fewest AND own.most
JOIN card_ranges AS org ON coalesce(org_cards, 0) BETWEEN org.fewest AND org.most
WHERE max_closed_date > base_date AND max_closed_date <= report_date
