-- The charges of all deliveries with all that each says about itself.
WITH labelled AS (
    SELECT
        *,
        CASE item_description
            WHEN '税金 VAT 类型' THEN 'VAT'
            WHEN 'Recurring Fee' THEN 'Support'
            WHEN '由于整合账单和小时行项目计算流程，该行项目包含舍入错误。' THEN 'Round'
        END AS charge_label,
        product_name AS p,
        usage_type AS u,
        item_description AS d,
        product_name = 'Amazon Elastic Compute Cloud' AS is_compute,
        product_name IN ('Amazon RDS Service', 'Amazon Relational Database Service') AS is_database,
        product_name = 'Amazon Simple Storage Service' AS is_storage,
        product_name = 'Amazon Simple Notification Service' AS is_notification
    FROM delivered_charges
),
typed AS (
    SELECT
        *,
        CASE
            WHEN charge_label IS NOT NULL OR p || u || d IS NULL THEN charge_label
            WHEN (is_compute OR is_database OR p IN ('Amazon ElastiCache', 'Amazon Redshift')) AND u LIKE '%:%'
                THEN u[strpos(u, ':') + 1:]
            WHEN p = 'Amazon DynamoDB' AND regexp_matches(u, '[wW]rite') THEN 'WriteCapacity'
            WHEN p = 'Amazon DynamoDB' AND regexp_matches(u, '[rR]ead') THEN 'ReadCapacity'
            WHEN is_compute AND u LIKE '%LoadBalancer%' THEN 'LoadBalancer'
            WHEN (is_compute OR is_database OR is_storage OR is_notification) AND u LIKE '%DataTransfer%'
                THEN 'DataTransfer'
            WHEN is_storage AND u LIKE '%EarlyDelete%' THEN 'EarlyDelete'
            WHEN is_notification AND u LIKE '%DeliveryAttempts%' THEN 'DeliveryAttempts'
            WHEN (is_storage OR is_notification OR p = 'Amazon Simple Queue Service') AND u LIKE '%Requests%'
                THEN 'Requests'
            WHEN (is_storage OR p = 'Amazon DynamoDB') AND u LIKE '%TimedStorage%' THEN 'TimedStorage'
            WHEN (is_compute OR p = 'AmazonCloudWatch') AND u LIKE '%DataProcessing%' THEN 'DataProcessing'
            WHEN p = 'AWS CloudTrail' AND u LIKE '%EventsRecorded%' THEN 'EventsRecorded'
            WHEN (is_compute OR is_database) AND u LIKE '%CloudFront%' THEN 'CloudFront'
            ELSE u
        END AS instance_type,
        CASE
            WHEN charge_label IS NOT NULL OR p || u || d IS NULL THEN charge_label
            WHEN p = 'Amazon DynamoDB' THEN 'DynamoDB'
            WHEN p = 'Amazon Redshift' THEN 'Redshift'
            WHEN p = 'Amazon Simple Queue Service' THEN 'SQS'
            WHEN is_notification THEN 'SNS'
            WHEN p = 'AmazonCloudWatch' THEN 'CloudWatch'
            WHEN p = 'AWS CloudTrail' THEN 'CloudTrail'
            WHEN p = 'Amazon ElastiCache' THEN if(d LIKE '%Redis%' AND d NOT LIKE '%Memcached%', 'Redis', 'ElastiCache')
            WHEN is_storage THEN if(d LIKE '%Glacier%', 'Glacier', 'S3')
            WHEN is_database THEN coalesce(
                ([engine FOR engine IN ['MySQL', 'SQL Server', 'PostgreSQL', 'Oracle'] IF contains(d, engine)])[1],
                'RDS'
            )
            WHEN NOT is_compute THEN p
            WHEN regexp_matches(d, '[lL]inux') THEN 'Linux'
            WHEN d LIKE '%RHEL%' THEN 'RHEL'
            WHEN regexp_matches(d, '[wW]indows') THEN 'Windows'
            WHEN d LIKE '%SQL Std%' THEN 'SQL Std'
            WHEN regexp_matches(d, 'LoadBalancer|load balancer') THEN 'ELB'
            WHEN d LIKE '%Elastic IP%' THEN 'EIP'
            WHEN u LIKE '%EBSOptimized%' THEN 'EBSOptimized'
            WHEN u LIKE '%EBS%' THEN 'EBS'
            WHEN u LIKE '%CW%' THEN 'CloudWatch'
            ELSE 'EC2'
        END AS platform
    FROM labelled
),
sized AS (
    SELECT
        *,
        regexp_replace(instance_type, '\.[^.]*$', '') AS instance_series,
        string_split(instance_type, '.')[-1] AS instance_size
    FROM typed
)
SELECT
    sized.*,
    if(charge_label = 'VAT', 'VAT', product_name) AS pool_product,
    coalesce(scale, 1) AS instance_scale,
    usage_quantity::DECIMAL(25, 10) * coalesce(scale, 1) AS instance_usage,
    is_compute AND u LIKE '%BoxUsage:%' AS is_instance_hour,
    CASE WHEN is_compute AND u LIKE '%MetricMonitorUsage%' AND strpos(resource_id, 'instance/') > 1
        THEN resource_id[strpos(resource_id, 'instance/') + 9:] END AS parent_id
FROM sized
LEFT JOIN size_scales ON size = instance_size
