-- The cleaned charges of all deliveries, with their place in the file.
WITH deliveries AS (
    SELECT
        *,
        strftime(billing_period, '%Y-%m') AS source_month,
        row_number() OVER (
            PARTITION BY strftime(billing_period, '%Y-%m') ORDER BY created_at DESC, delivery_id DESC
        ) = 1 AS is_current
    FROM export_deliveries
)
SELECT
    line_id,
    source_month,
    nullif(COLUMNS([
        'invoice_id', 'payer_account_id', 'linked_account_id', 'record_id', 'product_name', 'rate_id',
        'subscription_id', 'pricing_plan_id', 'usage_type', 'operation_name', 'availability_zone',
        'reserved_instance', 'item_description'
    ]), ''),
    times[1] AS usage_start,
    times[2] AS usage_end,
    amounts[1] AS usage_quantity,
    amounts[2] AS blended_rate,
    amounts[3] AS blended_cost,
    amounts[4] AS unblended_rate,
    amounts[5] AS unblended_cost,
    nullif(resource_id, '') AS resource_id,
    CASE
        WHEN NOT list_contains(header_names, 'user:Project') THEN 'legacy-default'
        WHEN trimmed NOT IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL') THEN trimmed
    END AS tag_project,
    nullif(COLUMNS(['tag_name', 'tag_bill', 'tag_billtag', 'tag_division', 'tag_customer']), ''),
    delivery_id,
    is_current,
    row_number() OVER (ORDER BY record_type, line_id) AS file_position
FROM (SELECT *, regexp_replace(tag_project, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed FROM typed_export)
JOIN deliveries USING (delivery_id)
WHERE is_charge
