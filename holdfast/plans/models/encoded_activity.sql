-- Codes and medians of the rows before October 2025, applied to all rows.
WITH fitted AS (
    SELECT list_sort(list(DISTINCT program_id), 'ASC', 'NULLS FIRST') AS programs,
        list_sort(list(DISTINCT attrition_type), 'ASC', 'NULLS FIRST') AS types,
        median(volume::DOUBLE) AS usual_volume, median(outstanding_cards::DOUBLE) AS usual_cards
    FROM account_activity
    WHERE activity_month < DATE '2025-10-01'
)
SELECT account_id, activity_month, activity_month < DATE '2025-10-01' AS is_training,
    coalesce(list_position(programs, program_id), 0) - 1 AS program_code,
    coalesce(list_position(types, attrition_type), 0) - 1 AS attrition_code,
    coalesce(volume::DOUBLE, usual_volume) AS volume_filled,
    coalesce(outstanding_cards::DOUBLE, usual_cards) AS cards_filled
FROM account_activity, fitted
