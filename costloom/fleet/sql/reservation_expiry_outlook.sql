WITH active AS (
    SELECT product_description AS platform, instance_type, strftime(end_time, '%Y-%m') AS ends, instance_count
    FROM flatten_reservations
    WHERE reservation_state = 'active'
),
months AS (
    SELECT
        platform,
        instance_type,
        end_month,
        coalesce(sum(instance_count) FILTER (ends = end_month), 0)::BIGINT AS ending_count,
        coalesce(sum(instance_count) FILTER (ends > end_month OR ends IS NULL), 0)::BIGINT AS remaining_count,
        coalesce(running_count, 0) AS running_count
    FROM (SELECT DISTINCT platform, instance_type, ends AS end_month FROM active WHERE ends IS NOT NULL)
    JOIN active USING (platform, instance_type)
    JOIN reservation_coverage USING (platform, instance_type)
    GROUP BY ALL
)
SELECT *, greatest(running_count - remaining_count, 0) AS uncovered_count FROM months
