-- The first entry that the cost-centre map has for each project.
SELECT project, nullif(project_group, '') AS project_group, nullif(cost_division, '') AS cost_division
FROM cost_centre_map
QUALIFY row_number() OVER (PARTITION BY project ORDER BY entry_no) = 1
