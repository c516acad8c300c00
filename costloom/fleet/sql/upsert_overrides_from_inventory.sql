WITH tags AS (
    SELECT instance_id AS resource_id, project FROM listed_instances
    UNION ALL
    SELECT volume_id, project FROM flatten_volumes
),
offers AS (SELECT resource_id, min(project) AS offer FROM tags WHERE resource_id <> '' AND project <> '' GROUP BY ALL)
SELECT
    resource_id,
    coalesce(offer, held.project) AS project,
    held.project AS previous_project,
    CASE
        WHEN held.project IS NULL THEN 'inserted'
        WHEN offer <> held.project THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM first_overrides AS held
FULL JOIN offers USING (resource_id)
