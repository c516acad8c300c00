WITH stored AS (
    SELECT
        stage, source_month, tag_project AS project, status, project_group, cost_division, unblended_cost,
        coalesce(total_cost, 0) AS total_cost
    FROM calculate_bill
    JOIN (VALUES ('calculated'), ('history'), ('estimate')) AS later(stage) ON stage <> 'estimate' OR status = 'estimated'
    UNION ALL BY NAME
    SELECT 'raw' AS stage, source_month, tag_project AS project, unblended_cost FROM normalize_bill
    UNION ALL BY NAME
    SELECT 'traced' AS stage, source_month, project, unblended_cost
    FROM trace_projects JOIN normalize_bill USING (line_id, source_month)
)
SELECT
    stage, source_month, project, status, project_group, cost_division,
    count(*) AS line_count, coalesce(sum(unblended_cost), 0) AS unblended_cost, sum(total_cost) AS total_cost
FROM stored
GROUP BY ALL
