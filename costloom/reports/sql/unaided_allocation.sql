-- Each line's project and fully allocated cost if there were no overrides.
WITH RECURSIVE lines AS (SELECT * FROM delivered_charges WHERE is_current),
resources AS (
    SELECT resource_id, source_month, arg_min(tag_project, file_position) AS project FROM lines GROUP BY ALL
),
fills AS (
    SELECT * FROM resources WHERE project IS NOT NULL
    UNION ALL
    SELECT r.resource_id, r.source_month, later.project
    FROM resources AS r
    JOIN fills AS later ON later.resource_id = r.resource_id
        AND (later.source_month || '-01')::DATE = (r.source_month || '-01')::DATE + INTERVAL 1 MONTH
    WHERE r.project IS NULL
),
owned AS (
    SELECT l.source_month, adjusted_cost, coalesce(parent.project, l.tag_project, own.project) AS project
    FROM lines AS l
    JOIN amortize_pool_cost USING (line_id)
    JOIN inherit_monitoring_project AS m USING (line_id)
    LEFT JOIN fills AS own ON own.resource_id = l.resource_id AND own.source_month = l.source_month
    LEFT JOIN fills AS parent ON parent.resource_id = m.parent_id AND parent.source_month = l.source_month
)
SELECT
    source_month,
    project,
    adjusted_cost * coalesce(
        sum(adjusted_cost) OVER bill / nullif(round(sum(adjusted_cost) FILTER (project IS NOT NULL) OVER bill, 10), 0),
        1
    ) AS total_cost
FROM owned
WINDOW bill AS (PARTITION BY source_month)
QUALIFY project IS NOT NULL
