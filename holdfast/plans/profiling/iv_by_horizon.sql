-- Information values with one column per horizon.
-- uses: feature_profile
SELECT *, row_number() OVER (ORDER BY iv_3m DESC NULLS LAST, feature)::INT AS iv_rank
FROM (
    SELECT feature, max(iv) FILTER (target = 'target_3m') AS iv_3m,
        max(iv) FILTER (target = 'target_6m') AS iv_6m, max(iv) FILTER (target = 'target_8m') AS iv_8m,
        max(iv) FILTER (target = 'target_12m') AS iv_12m
    FROM feature_profile
    GROUP BY feature
)
