-- The last line of each program and the priority of its tier.
WITH kept AS (
    SELECT trim(lines.program_id) AS program_id, trim(arg_max(lines.tier, line_no)) AS tier
    FROM program_tiers AS lines
    WHERE lines.program_id <> '' AND lines.tier <> ''
    GROUP BY ALL
)
SELECT *,
    CASE WHEN lower(tier) IN ('', 'unknown') THEN 9999
         ELSE 2 * coalesce(try_cast(regexp_extract(tier, '[0-9]+') AS BIGINT), 9998)
             - ends_with(lower(tier), 'universal')::INT END AS tier_priority
FROM kept
