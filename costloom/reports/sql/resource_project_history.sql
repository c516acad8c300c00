WITH tags AS (
    SELECT resource_id, usage_start, arg_min(tag_project, line_id) AS project
    FROM normalize_bill
    WHERE resource_id IS NOT NULL AND usage_start IS NOT NULL AND tag_project IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM tags
    QUALIFY project IS DISTINCT FROM lag(project) OVER (PARTITION BY resource_id ORDER BY usage_start)
)
SELECT
    resource_id, row_number() OVER life AS version_no, project, usage_start AS valid_from,
    lead(usage_start) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY resource_id ORDER BY usage_start)
