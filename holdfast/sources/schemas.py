"""Declared schemas of the raw source tables. Volumes are in gallons; timestamps are timezone-naive UTC."""

SCHEMAS = {
    # One row per account.
    "accounts": """
        account_id string, account_uri string, current_org_id string, account_type string,
        platform string, is_active boolean, open_date date, closed_date date, partner string,
        is_government boolean, national_id string, class_code string, industry_code string,
        industry_name string, eligibility_tags array<string>,
        acquisition struct<sales_type: string, campaign_type: string, campaign_tactic: string>,
        applications array<struct<
            credit_score: string, bureau_score: string, approved_limit: string, fleet_size: string,
            years_in_business: string, risk_grade: string, campaign_type: string,
            fraud_decision: string, fraud_flag: boolean>>,
        addresses array<struct<
            postal_code: string, account_lat: double, account_lon: double, secondary_lat: double,
            secondary_lon: double, org_lat: double, org_lon: double, centroid_lat: double,
            centroid_lon: double>>
    """,
    # One row per account and ownership period; valid_to is exclusive, and null for the current period.
    "ownership_history": """
        account_uri string, org_id string, valid_from timestamp_ntz, valid_to timestamp_ntz
    """,
    # Usage and closure state per account and month; corrections arrive as additional rows.
    "account_activity": """
        account_id string, activity_month date, program_id string, attrition_type string,
        closed_date date, volume decimal(18,2), in_network_volume decimal(18,2),
        fuel_spend decimal(18,2), gross_spend decimal(18,2), out_network_spend decimal(18,2),
        transactions bigint, active_cards bigint, outstanding_cards bigint, tenure_months bigint,
        loaded_on date
    """,
    # Credit position per account and reported day, from the live feed and its archives.
    "receivables_daily": """
        account_id string, business_date date, days_past_due int, aged_balance decimal(18,2),
        invoice_balance decimal(18,2), balance decimal(18,2), credit_limit decimal(18,2),
        recourse_code string, feed string
    """,
    # One row per billed item.
    "revenue_lines": """
        account_id string, revenue_date date, revenue_code string, category string,
        amount decimal(18,2)
    """,
    # One row per payment attempt. Rows with the same auth_id are duplicates.
    "card_authorizations": """
        auth_id bigint, account_id string, result_code string, occurred_at timestamp_ntz
    """,
    # One row per fuel transaction line item; date_key is the purchase date as yyyyMMdd.
    "purchase_lines": """
        transaction_id bigint, card_id bigint, account_id string, partner string, site_id bigint,
        posted_date date, date_key int, volume decimal(18,2), in_network_volume decimal(18,2)
    """,
    # One row per support case and reason it was filed under.
    "support_cases": """
        case_id bigint, account_id string, crm_account_id bigint, reason string,
        case_status string, created_at timestamp_ntz
    """,
    # One row per call and phone system. Rows with the same call_id and feed are duplicates.
    "voice_calls": """
        call_id bigint, feed string, case_id bigint, crm_account_id bigint, queue_name string,
        score string, created_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,
        duration_seconds bigint
    """,
    # One row per account and credit bureau update.
    "bureau_reports": """
        account_id string, updated_at timestamp_ntz, trade_accounts bigint, open_lines bigint,
        open_cards bigint, closed_lines bigint, closed_involuntary bigint, balance decimal(18,2),
        utilization double
    """,
    # One row per site version; coordinates are in degrees, stored as strings.
    "fuel_sites": "site_id bigint, lat string, lon string, is_current boolean, in_network boolean",
    # One row per line of a manually maintained list; later lines override earlier ones.
    "program_tiers": "line_no bigint, program_id string, tier string",
}
