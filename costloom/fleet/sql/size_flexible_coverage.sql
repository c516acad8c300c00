WITH units AS (
    SELECT
        platform,
        regexp_replace(instance_type, '\.[^.]*$', '') AS instance_series,
        coalesce(sum(running_count * coalesce(scale, 1)), 0)::BIGINT AS running_units,
        coalesce(sum(reserved_count * coalesce(scale, 1)), 0)::BIGINT AS reserved_units
    FROM reservation_coverage
    LEFT JOIN size_scales ON size = string_split(instance_type, '.')[-1]
    GROUP BY ALL
)
SELECT
    *,
    greatest(running_units - reserved_units, 0) AS uncovered_units,
    greatest(reserved_units - running_units, 0) AS spare_units
FROM units
