WITH RECURSIVE shared AS (
    SELECT account_id, instance_id, 'group ' || group_id AS hub
    FROM flatten_instances
    WHERE group_name IS DISTINCT FROM 'default'
    UNION
    SELECT account_id, instance_id, 'balancer ' || balancer_name
    FROM flatten_load_balancers
    SEMI JOIN listed_instances USING (account_id, instance_id)
),
connected AS (
    SELECT account_id, instance_id, instance_id AS other FROM listed_instances
    UNION
    SELECT c.account_id, c.instance_id, b.instance_id
    FROM connected AS c
    JOIN shared AS a ON a.account_id = c.account_id AND a.instance_id = c.other
    JOIN shared AS b ON b.account_id = a.account_id AND b.hub = a.hub
),
members AS (
    SELECT account_id, instance_id, min(other) AS stack_id, count(*) AS stack_size, nullif(project, '') AS project
    FROM connected
    JOIN listed_instances USING (account_id, instance_id)
    GROUP BY ALL
),
winners AS (
    SELECT account_id, stack_id, project AS stack_project
    FROM members
    WHERE project IS NOT NULL
    GROUP BY account_id, stack_id, project
    QUALIFY row_number() OVER (PARTITION BY account_id, stack_id ORDER BY count(*) DESC, project) = 1
)
SELECT members.*, stack_project FROM members LEFT JOIN winners USING (account_id, stack_id)
