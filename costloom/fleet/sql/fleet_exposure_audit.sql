SELECT
    account_id, instance_id, state_name, project, instance_name, public_ip, group_name, port_class, balancer_name,
    allocation_id
FROM flatten_instances
LEFT JOIN security_group_exposure USING (account_id, group_id)
LEFT JOIN flatten_load_balancers USING (account_id, instance_id)
LEFT JOIN (SELECT * EXCLUDE (instance_id) FROM flatten_addresses) USING (account_id, public_ip)
