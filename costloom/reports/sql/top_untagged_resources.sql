WITH resources AS (
    SELECT
        source_month, resource_id,
        coalesce(sum(unblended_cost), 0) AS unblended_cost,
        count(*) AS line_count,
        max(usage_start) AS last_usage
    FROM normalize_bill
    JOIN inherit_monitoring_project USING (line_id, source_month)
    WHERE project IS NULL AND resource_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_month,
    row_number() OVER (PARTITION BY source_month ORDER BY unblended_cost DESC, resource_id) AS cost_rank,
    * EXCLUDE (source_month)
FROM resources
QUALIFY cost_rank <= 20
