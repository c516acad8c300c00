WITH stored AS (SELECT *, (source_month || '-01')::TIMESTAMP AS month FROM bill_manifest),
runs AS (
    SELECT unnest(generate_series(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of FROM stored
),
ends AS (
    SELECT
        as_of,
        if(as_of IN (SELECT month FROM stored WHERE stage = 'export'), as_of, as_of - INTERVAL 1 MONTH) AS month
    FROM runs
),
pending AS (
    SELECT as_of, month FROM ends
    UNION ALL
    SELECT as_of, month - INTERVAL 1 MONTH
    FROM ends
    WHERE month NOT IN (SELECT month FROM stored WHERE status = 'final')
)
SELECT strftime(as_of, '%Y-%m') AS as_of_month, strftime(month, '%Y-%m') AS source_month FROM pending
