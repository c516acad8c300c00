SELECT
    account_id,
    balancer_name,
    member.instance_id,
    if(list_bool_or([one.listener.balancer_port IN (80, 8080, 433) FOR one IN listeners]), 'web', '') AS web_flag
FROM (SELECT *, unnest(instances) AS member FROM (SELECT DISTINCT * FROM balancer_listing))
WHERE member.instance_id IS NOT NULL
