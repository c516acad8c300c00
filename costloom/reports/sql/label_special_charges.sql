SELECT
    line_id, source_month, charge_label, pool_product AS product_name, coalesce(charge_label, usage_type) AS usage_type
FROM current_charges
