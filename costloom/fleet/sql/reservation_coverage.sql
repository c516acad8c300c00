WITH running AS (
    SELECT platform, instance_type, count(*) AS running_count
    FROM instance_platforms
    WHERE state_name = 'running'
    GROUP BY ALL
),
reserved AS (
    SELECT product_description AS platform, instance_type, coalesce(sum(instance_count), 0)::BIGINT AS reserved_count
    FROM flatten_reservations
    WHERE reservation_state = 'active'
    GROUP BY ALL
)
SELECT 'EC2' AS product_name, platform, instance_type, running_count, reserved_count
FROM running
FULL JOIN reserved USING (platform, instance_type)
WHERE platform IS NOT NULL AND instance_type IS NOT NULL
