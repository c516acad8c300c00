SELECT
    line_id, source_month, invoice_id, linked_account_id, item_description, usage_start, tag_project,
    cost_division, unblended_cost, total_cost, bill_cycle
FROM calculate_bill
WHERE status = 'final'
