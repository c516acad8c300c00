WITH used AS (
    SELECT
        date_trunc('hour', usage_start) AS hour,
        usage_type[strpos(usage_type, ':') + 1:] AS instance_type,
        sum(usage_quantity) AS hours
    FROM current_charges
    WHERE is_instance_hour AND usage_start IS NOT NULL
    GROUP BY ALL
),
span AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM used),
reserved AS (
    SELECT hour, instance_type, sum(instance_count)::BIGINT AS hours
    FROM (SELECT DISTINCT * FROM reservation_listing)
    JOIN span ON start_time <= hour AND hour < end_time
    WHERE reservation_state IN ('active', 'retired') AND instance_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour::DATE AS usage_day,
    instance_type,
    sum(coalesce(used.hours, 0)) AS used_hours,
    sum(coalesce(reserved.hours, 0))::BIGINT AS reserved_hours,
    sum(least(coalesce(used.hours, 0), coalesce(reserved.hours, 0))) AS covered_hours
FROM used
FULL JOIN reserved USING (hour, instance_type)
GROUP BY ALL
HAVING used_hours <> 0 OR reserved_hours <> 0
