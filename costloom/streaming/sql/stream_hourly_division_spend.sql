SELECT
    date_trunc('hour', usage_start) AS hour_start,
    cost_division,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost
FROM normalize_bill
LEFT JOIN first_cost_centres ON project = tag_project
WHERE usage_start IS NOT NULL
GROUP BY ALL
