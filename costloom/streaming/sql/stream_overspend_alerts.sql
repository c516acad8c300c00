WITH hours AS (
    SELECT
        linked_account_id, source_month,
        date_trunc('hour', usage_start) AS hour,
        coalesce(sum(unblended_cost), 0) AS cost
    FROM normalize_bill
    WHERE linked_account_id IS NOT NULL AND usage_start IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT linked_account_id, source_month, sum(cost) AS month_cost FROM hours GROUP BY ALL),
running AS (SELECT *, sum(cost) OVER (PARTITION BY linked_account_id, source_month ORDER BY hour) AS so_far FROM hours)
SELECT
    m.linked_account_id, m.source_month, min(hour) AS crossed_hour, m.month_cost, previous.month_cost AS previous_cost
FROM months AS m
JOIN running USING (linked_account_id, source_month)
JOIN months AS previous ON previous.linked_account_id = m.linked_account_id
    AND (previous.source_month || '-01')::DATE + INTERVAL 1 MONTH = (m.source_month || '-01')::DATE
WHERE previous.month_cost > 0 AND m.month_cost > previous.month_cost AND so_far > previous.month_cost
GROUP BY ALL
