SELECT
    resource_id,
    min(usage_start) AS first_seen,
    max(usage_start) AS last_seen,
    last(tag_project ORDER BY usage_start NULLS FIRST, line_id) FILTER (tag_project IS NOT NULL) AS latest_project,
    count(*) AS line_count,
    coalesce(sum(unblended_cost) FILTER (tag_project IS NULL), 0) AS untagged_cost
FROM normalize_bill
WHERE resource_id IS NOT NULL
GROUP BY resource_id
