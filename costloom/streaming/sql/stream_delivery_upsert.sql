SELECT
    source_month, linked_account_id, product_name, delivery_id,
    count(*) AS line_count,
    coalesce(sum(unblended_cost), 0) AS unblended_cost
FROM delivered_charges
WHERE is_current
GROUP BY ALL
