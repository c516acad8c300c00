-- Every rule of every security group, with its place in the group's list.
WITH rules AS (
    SELECT group_id, account_id, unnest(ip_permissions) AS rule, generate_subscripts(ip_permissions, 1) AS position
    FROM (SELECT DISTINCT * FROM security_group_listing)
)
SELECT group_id, account_id, position, rule.* FROM rules WHERE rule IS NOT NULL
