-- Traced lines under each month that they are compared in: their own, and the next as its previous month.
WITH months AS (
    SELECT DISTINCT
        source_month AS month,
        strftime((source_month || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m') AS previous
    FROM normalize_bill
)
SELECT month, source_month = previous AS is_previous, lines.*
FROM months
JOIN traced_charges AS lines ON source_month IN (month, previous)
WHERE previous IN (SELECT month FROM months)
