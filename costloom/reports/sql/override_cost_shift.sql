WITH sides AS (
    SELECT source_month, project, total_cost, true AS overridden FROM allocate_untagged_cost
    UNION ALL
    SELECT source_month, project, total_cost, false FROM unaided_allocation
)
SELECT
    source_month,
    project,
    count(*) FILTER (overridden) AS lines_with,
    count(*) FILTER (NOT overridden) AS lines_without,
    coalesce(sum(total_cost) FILTER (overridden), 0) AS cost_with,
    coalesce(sum(total_cost) FILTER (NOT overridden), 0) AS cost_without
FROM sides
WHERE project IS NOT NULL
GROUP BY ALL
