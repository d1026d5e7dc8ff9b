-- raw_sales as it stood at 2025-12-10 00:00.
SELECT * FROM raw_sales WHERE load_time <= TIMESTAMP '2025-12-10 00:00:00'
