SELECT
    source_month,
    CASE grouping(cost_division, project_group, tag_project)
        WHEN 0 THEN 'project' WHEN 1 THEN 'group' WHEN 3 THEN 'division' ELSE 'month'
    END AS rollup_level,
    cost_division, project_group, tag_project AS project,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost,
    coalesce(sum(adjusted_cost), 0) AS adjusted_cost,
    coalesce(sum(total_cost), 0) AS total_cost
FROM calculate_bill
GROUP BY source_month, ROLLUP (cost_division, project_group, tag_project)
