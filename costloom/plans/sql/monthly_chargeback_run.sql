-- Holds when the newest delivered month is among the open ones, so that no later month lends tags.
SELECT
    source_month, status, cost_division, project_group, tag_project AS project,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost,
    coalesce(sum(adjusted_cost), 0) AS adjusted_cost,
    coalesce(sum(total_cost), 0) AS total_cost
FROM calculate_bill
JOIN pending_months USING (source_month)
WHERE as_of_month = (SELECT strftime(max(billing_period), '%Y-%m') FROM export_deliveries)
GROUP BY ALL
