SELECT
    source_month,
    strftime(usage_start, '%Y-%m') AS usage_month,
    linked_account_id,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost,
    date_diff('month', usage_start, (source_month || '-01')::TIMESTAMP) AS months_late
FROM normalize_bill
WHERE months_late <> 0
GROUP BY ALL
