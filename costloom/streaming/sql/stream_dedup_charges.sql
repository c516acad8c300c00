WITH charges AS (
    SELECT * REPLACE (if(record_id NOT IN ('', '0'), NULL, line_id) AS line_id), count(*) AS copies
    FROM typed_export
    WHERE is_charge
    GROUP BY ALL
)
SELECT
    delivery_id,
    linked_account_id,
    count(*) AS kept_lines,
    sum(copies - 1)::BIGINT AS dropped_lines,
    coalesce(sum(amounts[5]), 0) AS kept_cost,
    coalesce(sum(amounts[5] * (copies - 1)), 0) AS dropped_cost
FROM charges
GROUP BY ALL
