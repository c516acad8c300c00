SELECT volume_id, account_id, instance_id, volume.project AS current_project, instance.project AS new_project
FROM flatten_volumes AS volume
JOIN listed_instances AS instance USING (account_id, instance_id)
WHERE instance.project IS NOT NULL AND instance.project IS DISTINCT FROM volume.project
