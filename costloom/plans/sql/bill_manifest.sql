SELECT object_key, stage, status, left(right(object_key, length(suffix) + 7), 7) AS source_month, size_bytes
FROM store_listing
JOIN (
    VALUES
        ('exports/[^/]*', '.csv.zip', 'export', NULL),
        ('raw/raw', '.csv', 'raw', NULL),
        ('trac/trac', '.csv', 'traced', NULL),
        ('tags/cost_tags', '.csv', 'tags', NULL),
        ('calc/calc', '.csv', 'calculated', 'final'),
        ('calc/estimated', '.csv', 'calculated', 'estimated')
) AS forms(prefix, suffix, stage, status)
    ON regexp_full_match(object_key, prefix || '-\d{4}-(0[1-9]|1[0-2])' || regexp_escape(suffix))
