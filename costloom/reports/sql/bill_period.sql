WITH months AS (
    SELECT
        source_month,
        max(usage_start) FILTER (platform IS DISTINCT FROM 'Support') AS latest,
        coalesce(min(usage_start) FILTER (charge_label = 'VAT'), (source_month || '-01')::TIMESTAMP) AS bill_start,
        coalesce(
            max(usage_end) FILTER (charge_label = 'VAT') + INTERVAL 1 SECOND,
            (source_month || '-01')::TIMESTAMP + INTERVAL 1 MONTH
        ) AS bill_terminate
    FROM current_charges
    GROUP BY source_month
)
SELECT
    source_month,
    bill_start,
    latest + INTERVAL 1 HOUR AS bill_stop,
    bill_terminate,
    strftime(latest, '%Y-%m') AS bill_cycle,
    floor((epoch_us(bill_terminate) - epoch_us(latest)) / 3600e6)::BIGINT - 1 AS hours_remaining
FROM months
