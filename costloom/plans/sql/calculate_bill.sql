SELECT
    line_id,
    source_month,
    if(bool_or(invoice_id = 'Estimated') OVER (PARTITION BY source_month), 'estimated', 'final') AS status,
    b.* EXCLUDE (line_id, source_month, tag_bill, tag_billtag, tag_division, tag_customer)
        REPLACE (l.product_name AS product_name, l.usage_type AS usage_type, project AS tag_project),
    project_group, cost_division, instance_type, platform, adjusted_cost, total_cost,
    bill_start, bill_stop, bill_terminate, bill_cycle,
    instance_series, instance_size, instance_scale, instance_usage
FROM normalize_bill AS b
JOIN label_special_charges AS l USING (line_id, source_month)
JOIN classify_instance_type USING (line_id, source_month)
JOIN classify_platform USING (line_id, source_month)
JOIN normalize_usage USING (line_id, source_month)
JOIN allocate_untagged_cost USING (line_id, source_month)
JOIN bill_period USING (source_month)
LEFT JOIN month_cost_tags USING (source_month, project)
