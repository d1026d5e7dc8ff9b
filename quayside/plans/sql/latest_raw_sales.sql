-- The ten most recently updated raw sales lines.
SELECT CAST(row_number() OVER (ORDER BY last_updated DESC NULLS FIRST, sale_id NULLS LAST, customer_id NULLS LAST,
         product_id NULLS LAST, store_id NULLS LAST, sale_date NULLS LAST, amount NULLS LAST,
         discount_applied NULLS LAST, region NULLS LAST, data_source NULLS LAST, file_name NULLS LAST,
         load_time NULLS LAST) AS INTEGER) AS rank, *
FROM raw_sales
ORDER BY rank
LIMIT 10
