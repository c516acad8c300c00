-- The first project that the override list gives each resource.
SELECT resource_id, arg_min(project, entry_no) AS project
FROM resource_overrides
WHERE resource_id <> '' AND project <> ''
GROUP BY resource_id
