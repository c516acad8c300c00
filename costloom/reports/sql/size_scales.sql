-- How many micro instances each size is worth.
SELECT * FROM (VALUES ('micro', 1), ('small', 2), ('medium', 4), ('large', 8), ('xlarge', 16)) AS named(size, scale)
UNION ALL
SELECT n || 'xlarge', 16 * n FROM unnest([2, 4, 8, 10, 16, 32, 64, 128]) AS multiples(n)
