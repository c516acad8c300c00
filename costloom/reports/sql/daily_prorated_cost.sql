WITH days AS (
    SELECT *, unnest(range(usage_start::DATE::TIMESTAMP, usage_end, INTERVAL 1 DAY)) AS day
    FROM normalize_bill
    WHERE usage_end > usage_start
),
shares AS (
    SELECT
        day,
        linked_account_id,
        unblended_cost::DOUBLE
            * (epoch_us(least(usage_end, day + INTERVAL 1 DAY)) - epoch_us(greatest(usage_start, day)))
            / (epoch_us(usage_end) - epoch_us(usage_start)) AS cost
    FROM days
    UNION ALL
    SELECT usage_start, linked_account_id, unblended_cost
    FROM normalize_bill
    WHERE (usage_end > usage_start) IS NOT TRUE
)
SELECT day::DATE AS usage_day, linked_account_id, count(*) AS line_count, coalesce(sum(cost), 0) AS prorated_cost
FROM shares
GROUP BY ALL
