-- Mutual information by its definition, over the pairs of value and label.
WITH long AS (
    SELECT (year(closed_date) < 3000) IS TRUE AS label,
        unnest(['account_type', 'platform', 'partner', 'class_code', 'industry_code']) AS feature,
        unnest([account_type, platform, partner, class_code, industry_code]) AS x
    FROM accounts
), pairs AS (
    SELECT feature, x, label, count(*) / (SELECT count(*) FROM accounts) AS p
    FROM long
    GROUP BY feature, x, label
), terms AS (
    SELECT *, p * ln(
        p / sum(p) OVER (PARTITION BY feature, x) / sum(p) OVER (PARTITION BY feature, label)
    ) AS term
    FROM pairs
)
SELECT feature, count(DISTINCT [x]) AS distinct_values, sum(term) AS mutual_info
FROM terms
GROUP BY ALL
