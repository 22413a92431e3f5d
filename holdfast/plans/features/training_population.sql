-- The clean, mature rows with both targets and all features.
-- uses: model_features
SELECT * EXCLUDE (
    status, open_accounts, target_8m, is_noise, is_post_attrition, immature_8m, short_history_15m,
    fleet_segment, revenue_per_account
)
FROM model_features
WHERE NOT (is_noise OR is_post_attrition OR immature_8m OR short_history_15m)
