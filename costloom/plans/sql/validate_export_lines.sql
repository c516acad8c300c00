WITH checked AS (
    SELECT
        line_id,
        unnest([
            CASE WHEN delivery_id NOT IN (SELECT delivery_id FROM export_deliveries) THEN 'unknown_delivery' END,
            CASE WHEN NOT is_charge
                AND coalesce(record_type, '') NOT IN ('AccountTotal', 'InvoiceTotal', 'StatementTotal')
                THEN 'unknown_record_type' END,
            CASE WHEN is_charge AND list_count(amounts) < len([
                cell FOR cell IN [usage_quantity, blended_rate, blended_cost, unblended_rate, unblended_cost]
                IF cell <> ''
            ]) THEN 'bad_amount' END,
            CASE WHEN is_charge AND list_count(times) < len([cell FOR cell IN [usage_start, usage_end] IF cell <> ''])
                THEN 'bad_time' END,
            CASE WHEN is_charge AND coalesce(unblended_cost, '') = '' THEN 'missing_cost' END,
            CASE WHEN record_type = 'LineItem' AND coalesce(usage_start, '') = '' THEN 'missing_start' END,
            CASE WHEN record_type = 'LineItem' AND coalesce(linked_account_id, '') = '' THEN 'missing_account' END,
            CASE WHEN record_type = 'LineItem' AND times[2] < times[1] THEN 'reversed_period' END
        ]) AS problem,
        delivery_id
    FROM typed_export
)
SELECT * FROM checked WHERE problem IS NOT NULL
