SELECT DISTINCT
    volume_id, account_id, volume_type, size_gb, create_time,
    ([tag.tag_value FOR tag IN tags IF tag.tag_key = 'Project'])[-1] AS project,
    coalesce(list_count(attachments), 0) > 0 AS is_attached,
    ([one.instance_id FOR one IN attachments IF one IS NOT NULL])[1] AS instance_id
FROM volume_listing
