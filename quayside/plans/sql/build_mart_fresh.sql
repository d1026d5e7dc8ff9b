-- Inner join of clean sales and clean customers into mart rows.
WITH s AS (WITH valid AS (
  SELECT * FROM raw_sales
  WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    AND discount_applied > 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY last_updated DESC NULLS FIRST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
             store_id ASC NULLS LAST, sale_date ASC NULLS LAST, amount ASC NULLS LAST,
             discount_applied ASC NULLS LAST, region ASC NULLS LAST, data_source ASC NULLS LAST) AS rn
  FROM valid
)
SELECT sale_id, customer_id, product_id, store_id, sale_date,
       CASE WHEN amount < 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE amount END AS amount,
       discount_applied, region, data_source, last_updated
FROM ranked WHERE rn = 1
), c AS (WITH valid AS (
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
SELECT s.sale_id, s.customer_id, c.first_name, c.last_name, s.product_id, c.country, s.region, s.discount_applied
FROM s JOIN c ON s.customer_id = c.customer_id
