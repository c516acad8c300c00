WITH pairs AS (
    SELECT
        delivery_id,
        lag(delivery_id) OVER (
            PARTITION BY strftime(billing_period, '%Y-%m') ORDER BY created_at, delivery_id
        ) AS previous_delivery_id,
        strftime(billing_period, '%Y-%m') AS source_month
    FROM export_deliveries
    QUALIFY previous_delivery_id IS NOT NULL
),
records AS (
    SELECT
        delivery_id AS held_by, record_id,
        count(*) AS lines,
        coalesce(sum(usage_quantity), 0) AS quantity,
        coalesce(sum(unblended_cost), 0) AS cost
    FROM delivered_charges
    WHERE record_id <> '0'
    GROUP BY ALL
),
earlier AS (SELECT * FROM pairs JOIN records ON held_by = previous_delivery_id),
later AS (SELECT * FROM pairs JOIN records ON held_by = delivery_id)
SELECT
    delivery_id, record_id, previous_delivery_id, source_month,
    CASE
        WHEN earlier.lines IS NULL THEN 'added'
        WHEN later.lines IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    earlier.cost AS old_cost,
    later.cost AS new_cost
FROM earlier
FULL JOIN later USING (delivery_id, record_id, previous_delivery_id, source_month)
WHERE (earlier.lines = later.lines AND earlier.quantity = later.quantity AND earlier.cost = later.cost) IS NOT TRUE
