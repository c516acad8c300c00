SELECT
    source_month, linked_account_id, tag_project AS project,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost,
    coalesce(sum(adjusted_cost), 0) AS adjusted_cost,
    coalesce(sum(total_cost), 0) AS total_cost
FROM calculate_bill
GROUP BY ALL
