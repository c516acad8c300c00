SELECT
    entry_no,
    project,
    nullif(entry.project_group, '') AS project_group,
    nullif(entry.cost_division, '') AS cost_division,
    used.project_group AS used_group,
    used.cost_division AS used_division,
    coalesce(cost, 0) AS unblended_cost
FROM cost_centre_map AS entry
JOIN first_cost_centres AS used USING (project)
LEFT JOIN (SELECT project, sum(unblended_cost) AS cost FROM traced_charges GROUP BY project) USING (project)
WHERE nullif(entry.project_group, '') IS DISTINCT FROM used.project_group
    OR nullif(entry.cost_division, '') IS DISTINCT FROM used.cost_division
