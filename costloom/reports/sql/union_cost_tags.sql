SELECT 'month' AS origin, project, project_group, cost_division
FROM month_cost_tags
WHERE source_month = (SELECT max(source_month) FROM month_cost_tags)
UNION ALL
SELECT 'master', project, project_group, cost_division FROM cost_centre_map
