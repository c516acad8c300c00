WITH bills AS (
    SELECT
        delivery_id, source_month, created_at,
        count(*) AS line_count,
        count(*) FILTER (invoice_id = 'Estimated') AS estimated_lines
    FROM delivered_charges
    JOIN export_deliveries USING (delivery_id)
    GROUP BY ALL
)
SELECT
    delivery_id, source_month, if(estimated_lines > 0, 'estimated', 'final') AS status, line_count, estimated_lines,
    row_number() OVER (
        PARTITION BY source_month ORDER BY estimated_lines > 0, created_at DESC, delivery_id DESC
    ) = 1 AS is_best
FROM bills
