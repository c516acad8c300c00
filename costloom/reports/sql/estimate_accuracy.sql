WITH bills AS (
    SELECT
        delivery_id,
        coalesce(sum(unblended_cost), 0) AS cost,
        epoch_us(coalesce(min(usage_start) FILTER (charge_label = 'VAT'), month)) AS opens,
        epoch_us(max(usage_start) FILTER (platform IS DISTINCT FROM 'Support') + INTERVAL 1 HOUR) AS stops,
        epoch_us(
            coalesce(max(usage_end) FILTER (charge_label = 'VAT') + INTERVAL 1 SECOND, month + INTERVAL 1 MONTH)
        ) AS closes
    FROM (SELECT *, (source_month || '-01')::TIMESTAMP AS month FROM classified_charges)
    GROUP BY delivery_id, month
),
versions AS (SELECT * FROM bills JOIN resolve_month_version USING (delivery_id)),
invoices AS (SELECT source_month, cost AS invoiced_cost FROM versions WHERE is_best AND status = 'final')
SELECT
    delivery_id,
    source_month,
    floor((closes - stops) / 3600e6)::BIGINT AS hours_remaining,
    cost AS estimated_cost,
    cost * if(opens < stops AND stops < closes, (closes - opens) / nullif(stops - opens, 0), 1) AS projected_cost,
    invoiced_cost,
    projected_cost / nullif(invoiced_cost, 0) - 1 AS relative_error
FROM versions
JOIN invoices USING (source_month)
WHERE status = 'estimated'
