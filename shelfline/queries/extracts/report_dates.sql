-- The three as-of dates, numbered from the oldest.
SELECT * FROM (VALUES (1, DATE '2024-04-22'), (2, DATE '2024-05-06'), (3, DATE '2024-05-19')) AS d(report_number, as_of)
