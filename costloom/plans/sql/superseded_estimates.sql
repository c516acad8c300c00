SELECT source_month, estimate.object_key AS estimate_key, invoice.object_key AS final_key
FROM bill_manifest AS estimate
JOIN bill_manifest AS invoice USING (source_month)
WHERE estimate.status = 'estimated' AND invoice.status = 'final'
