WITH lines AS (
    SELECT *, lag(usage_start) OVER (PARTITION BY resource_id ORDER BY usage_start) AS previous_start
    FROM current_charges
    WHERE is_instance_hour AND resource_id IS NOT NULL AND usage_start IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (usage_start > previous_start + INTERVAL 90 MINUTE)
            OVER (PARTITION BY resource_id ORDER BY usage_start) AS session_no
    FROM lines
)
SELECT
    resource_id,
    min(usage_start) AS first_start,
    max(usage_start) AS last_start,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost
FROM numbered
GROUP BY resource_id, session_no
