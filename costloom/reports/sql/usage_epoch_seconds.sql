SELECT
    line_id,
    epoch_us(usage_start)::DECIMAL(24, 0) * 0.000001 AS start_seconds,
    epoch_us(usage_end)::DECIMAL(24, 0) * 0.000001 AS end_seconds
FROM normalize_bill
