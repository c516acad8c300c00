SELECT
    source_month,
    project AS old_project,
    if(product_name = 'Amazon DynamoDB', 'legacy-default', project) AS new_project,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost
FROM traced_charges
GROUP BY ALL
