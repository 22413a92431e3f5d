-- Drift of the latest three months, in bins cut at the earlier months' deciles.
WITH wide AS (
    SELECT date_diff('month', activity_month, max(activity_month) OVER ()) < 3 AS is_test,
        COLUMNS(['volume', 'gross_spend', 'transactions', 'outstanding_cards', 'tenure_months'])::DOUBLE
    FROM account_activity
), long AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE is_test) INTO NAME feature VALUE x
), cuts AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS points
    FROM (SELECT feature, list(x ORDER BY x) FILTER (NOT is_test) AS sorted FROM long GROUP BY ALL)
), bins AS (
    SELECT feature, len([point FOR point IN points IF point < x]) AS bin,
        count(*) FILTER (NOT is_test) AS train, count(*) FILTER (is_test) AS test
    FROM long JOIN cuts USING (feature)
    GROUP BY feature, bin
), shares AS (
    SELECT *, if(train = 0, 0.001, train / sum(train) OVER (PARTITION BY feature)) AS r,
        if(test = 0, 0.001, test / sum(test) OVER (PARTITION BY feature)) AS t
    FROM bins
)
SELECT feature, sum(train)::BIGINT AS train_values, sum(test)::BIGINT AS test_values,
    CASE WHEN least(train_values, test_values) > 0 THEN sum((t - r) * ln(t / r)) END AS psi
FROM shares
GROUP BY feature
