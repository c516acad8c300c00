SELECT account_id, instance_id, instance_type, state_name, platform FROM listed_instances
