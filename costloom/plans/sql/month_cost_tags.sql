SELECT DISTINCT source_month, project, project_group, cost_division
FROM trace_projects
LEFT JOIN first_cost_centres USING (project)
WHERE project IS NOT NULL
