-- Raw keys null or delivered more than once, with distinct version counts.
WITH sv AS (
  SELECT sale_id AS key_value, count(*) AS n FROM raw_sales
  GROUP BY sale_id, customer_id, product_id, store_id, sale_date, amount, discount_applied, region, data_source, last_updated
), cv AS (
  SELECT customer_id AS key_value, count(*) AS n FROM raw_customers
  GROUP BY customer_id, first_name, last_name, email, registration_date, country, last_updated
)
SELECT 'raw_sales' AS table_name, key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM sv GROUP BY key_value HAVING sum(n) > 1 OR key_value IS NULL
UNION ALL
SELECT 'raw_customers', key_value, CAST(sum(n) AS BIGINT), count(*)
FROM cv GROUP BY key_value HAVING sum(n) > 1 OR key_value IS NULL
