SELECT
    account_id, instance_id, state_name,
    coalesce(project, '') AS project,
    coalesce(instance_name, '') AS instance_name,
    coalesce(public_ip, '') AS public_ip,
    membership.group_name,
    membership.group_id
FROM (SELECT *, unnest(security_groups) AS membership FROM listed_instances)
WHERE membership IS NOT NULL
