WITH lines AS (SELECT t.*, parent_id, file_position FROM trace_projects AS t JOIN current_charges USING (line_id)),
parents AS (
    SELECT source_month, resource_id AS parent_id, arg_min(project, file_position) AS parent_project
    FROM lines
    GROUP BY source_month, resource_id
)
SELECT
    line_id, source_month, parent_id,
    coalesce(parent_project, project) AS project,
    parent_project IS NOT NULL AS inherited
FROM lines
LEFT JOIN parents USING (source_month, parent_id)
