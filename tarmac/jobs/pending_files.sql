-- Delivered .csv files without a SUCCESS ledger row, in name order.
WITH f AS (SELECT DISTINCT source_file AS file_name FROM flight_records WHERE source_file LIKE '%.csv')
SELECT f.file_name,
       CAST(row_number() OVER (ORDER BY f.file_name) AS INTEGER) AS load_order,
       l.status AS previous_status
FROM f LEFT JOIN load_ledger l ON l.file_name = f.file_name
WHERE l.status IS NULL OR l.status <> 'SUCCESS'
