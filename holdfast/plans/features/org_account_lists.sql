-- One sorted list of accounts per organization and month.
-- uses: owned_accounts
SELECT org_id, cohort_month, count(*) AS account_count,
    list(struct_pack(account_id, program_id, gross_spend, volume) ORDER BY account_id)
        AS account_list
FROM owned_accounts
GROUP BY ALL
