-- Newest complete version of each customer.
WITH valid AS (
  SELECT * FROM raw_customers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND registration_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY last_updated DESC NULLS FIRST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
             email ASC NULLS LAST, registration_date ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM valid
)
SELECT customer_id, first_name, last_name, email, registration_date, country, last_updated
FROM ranked WHERE rn = 1
