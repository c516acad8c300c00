-- Every export line, with its amounts and times also as numbers and timestamps where they are readable.
SELECT
    *,
    [
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(cell AS DECIMAL(20, 10)) END
        FOR cell IN [usage_quantity, blended_rate, blended_cost, unblended_rate, unblended_cost]
    ] AS amounts,
    [
        CASE WHEN cell >= '0001'
            AND regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(cell AS TIMESTAMP) END
        FOR cell IN [usage_start, usage_end]
    ] AS times,
    coalesce(record_type IN ('LineItem', 'Rounding'), false) AS is_charge
FROM billing_export
