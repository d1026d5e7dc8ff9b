-- The ten most recently updated raw customer lines.
SELECT CAST(row_number() OVER (ORDER BY last_updated DESC NULLS FIRST, customer_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST, email NULLS LAST, registration_date NULLS LAST, country NULLS LAST,
         file_name NULLS LAST, load_time NULLS LAST) AS INTEGER) AS rank, *
FROM raw_customers
ORDER BY rank
LIMIT 10
