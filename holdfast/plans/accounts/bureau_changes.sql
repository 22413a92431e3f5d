-- Each month's latest report (r0) beside those of three (r3) and six (r6) months before.
WITH reports AS (
    SELECT DISTINCT ON (account_id, reported) date_trunc('month', updated_at)::DATE AS reported,
        * REPLACE (balance::DECIMAL(38, 2) AS balance)
    FROM bureau_reports
    ORDER BY updated_at DESC, trade_accounts DESC, open_lines DESC, open_cards DESC,
        closed_lines DESC, closed_involuntary DESC, balance DESC, utilization DESC
), months AS (
    SELECT DISTINCT account_id, (reported + to_months(age))::DATE AS cohort_month
    FROM reports, (VALUES (0), (3), (6)) AS ages(age)
    WHERE cohort_month BETWEEN DATE '2023-01-01' AND DATE '2026-04-01'
)
SELECT months.*, r0.trade_accounts IS NOT NULL AS bureau_hit,
    r0.trade_accounts AS bureau_trade_accounts,
    r3.trade_accounts AS bureau_trade_accounts_3m_ago,
    r6.trade_accounts AS bureau_trade_accounts_6m_ago,
    coalesce(r0.trade_accounts, 0) - coalesce(r3.trade_accounts, 0)
        AS bureau_trade_accounts_change_3m,
    coalesce(r0.trade_accounts, 0) - coalesce(r6.trade_accounts, 0)
        AS bureau_trade_accounts_change_6m,
    r0.open_lines AS bureau_open_lines,
    r3.open_lines AS bureau_open_lines_3m_ago,
    r6.open_lines AS bureau_open_lines_6m_ago,
    coalesce(r0.open_lines, 0) - coalesce(r3.open_lines, 0) AS bureau_open_lines_change_3m,
    coalesce(r0.open_lines, 0) - coalesce(r6.open_lines, 0) AS bureau_open_lines_change_6m,
    r0.open_cards AS bureau_open_cards,
    r3.open_cards AS bureau_open_cards_3m_ago,
    r6.open_cards AS bureau_open_cards_6m_ago,
    coalesce(r0.open_cards, 0) - coalesce(r3.open_cards, 0) AS bureau_open_cards_change_3m,
    coalesce(r0.open_cards, 0) - coalesce(r6.open_cards, 0) AS bureau_open_cards_change_6m,
    r0.closed_lines AS bureau_closed_lines,
    r3.closed_lines AS bureau_closed_lines_3m_ago,
    r6.closed_lines AS bureau_closed_lines_6m_ago,
    coalesce(r0.closed_lines, 0) - coalesce(r3.closed_lines, 0) AS bureau_closed_lines_change_3m,
    coalesce(r0.closed_lines, 0) - coalesce(r6.closed_lines, 0) AS bureau_closed_lines_change_6m,
    r0.closed_involuntary AS bureau_closed_involuntary,
    r3.closed_involuntary AS bureau_closed_involuntary_3m_ago,
    r6.closed_involuntary AS bureau_closed_involuntary_6m_ago,
    coalesce(r0.closed_involuntary, 0) - coalesce(r3.closed_involuntary, 0)
        AS bureau_closed_involuntary_change_3m,
    coalesce(r0.closed_involuntary, 0) - coalesce(r6.closed_involuntary, 0)
        AS bureau_closed_involuntary_change_6m,
    r0.balance AS bureau_balance,
    r3.balance AS bureau_balance_3m_ago,
    r6.balance AS bureau_balance_6m_ago,
    coalesce(r0.balance, 0) - coalesce(r3.balance, 0) AS bureau_balance_change_3m,
    coalesce(r0.balance, 0) - coalesce(r6.balance, 0) AS bureau_balance_change_6m,
    r0.utilization AS bureau_utilization,
    r3.utilization AS bureau_utilization_3m_ago,
    r6.utilization AS bureau_utilization_6m_ago,
    coalesce(r0.utilization, 0) - coalesce(r3.utilization, 0) AS bureau_utilization_change_3m,
    coalesce(r0.utilization, 0) - coalesce(r6.utilization, 0) AS bureau_utilization_change_6m
FROM months
LEFT JOIN reports AS r0 ON r0.account_id = months.account_id AND r0.reported = cohort_month
LEFT JOIN reports AS r3
    ON r3.account_id = months.account_id AND r3.reported = cohort_month - to_months(3)
LEFT JOIN reports AS r6
    ON r6.account_id = months.account_id AND r6.reported = cohort_month - to_months(6)
