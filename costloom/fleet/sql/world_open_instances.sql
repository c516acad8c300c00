SELECT account_id, instance_id, port, public_ip, project, count(DISTINCT group_id) AS group_count
FROM flatten_instances
JOIN (SELECT *, unnest([22, 80, 443, 3306, 3389]) AS port FROM inbound_rules) USING (account_id, group_id)
WHERE state_name = 'running'
    AND public_ip <> ''
    AND list_contains(cidrs, '0.0.0.0/0')
    AND (ip_protocol = '-1' OR ip_protocol = 'tcp' AND port BETWEEN from_port AND to_port)
GROUP BY ALL
