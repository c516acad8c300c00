WITH costs AS (
    SELECT source_month, project, coalesce(sum(total_cost), 0) AS cost_to_date
    FROM allocate_untagged_cost
    WHERE project IS NOT NULL
        AND source_month IN (SELECT source_month FROM normalize_bill WHERE invoice_id = 'Estimated')
    GROUP BY ALL
)
SELECT
    costs.*,
    cost_to_date * if(
        bill_start < bill_stop AND bill_stop < bill_terminate,
        (epoch_us(bill_terminate) - epoch_us(bill_start)) / nullif(epoch_us(bill_stop) - epoch_us(bill_start), 0),
        1
    ) AS projected_cost,
    hours_remaining
FROM costs
JOIN bill_period USING (source_month)
