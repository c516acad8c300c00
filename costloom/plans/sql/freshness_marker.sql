SELECT min(payer_account_id) AS payer_account_id, bill_stop
FROM normalize_bill
JOIN bill_period USING (source_month)
WHERE bill_stop = (SELECT max(bill_stop) FROM bill_period)
GROUP BY bill_stop
