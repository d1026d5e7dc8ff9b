-- Second delivery upserted into customers_clean: kept, updated and inserted rows.
WITH t AS (WITH valid AS (
  SELECT * FROM (SELECT * FROM raw_customers WHERE load_time < TIMESTAMP '2025-11-01 00:00:00')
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
), s AS (WITH valid AS (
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
)
SELECT t.customer_id, t.first_name, t.last_name, t.email, t.registration_date, t.country, t.last_updated, 'keep' AS action FROM t LEFT JOIN s ON s.customer_id = t.customer_id
WHERE s.customer_id IS NULL OR NOT coalesce(s.last_updated > t.last_updated, false)
UNION ALL
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.registration_date, s.country, s.last_updated, 'update' AS action FROM s JOIN t ON s.customer_id = t.customer_id
WHERE coalesce(s.last_updated > t.last_updated, false)
UNION ALL
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.registration_date, s.country, s.last_updated, 'insert' AS action FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.customer_id = s.customer_id)
