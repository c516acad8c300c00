WITH classes AS (
    SELECT
        group_id,
        arg_min(
            CASE
                WHEN from_port IS NULL OR to_port IS NULL THEN 'all'
                WHEN 80 BETWEEN from_port AND to_port THEN '80'
            END,
            position
        ) AS decided,
        arg_max(if(433 BETWEEN from_port AND to_port, '433', ''), position) AS of_last_rule
    FROM inbound_rules
    GROUP BY group_id
)
SELECT DISTINCT group_id, account_id, coalesce(decided, of_last_rule, '') AS port_class
FROM security_group_listing
LEFT JOIN classes USING (group_id)
