-- Newest delivered version of every sale, valid or not.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY last_updated DESC NULLS FIRST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
             store_id ASC NULLS LAST, sale_date ASC NULLS LAST, amount ASC NULLS LAST,
             discount_applied ASC NULLS LAST, region ASC NULLS LAST, data_source ASC NULLS LAST) AS rn
  FROM raw_sales WHERE sale_id IS NOT NULL
)
SELECT sale_id, customer_id, product_id, store_id, sale_date, amount, discount_applied, region,
       data_source, last_updated,
       (customer_id IS NOT NULL AND sale_date IS NOT NULL AND coalesce(discount_applied > 0, false)) AS valid
FROM ranked WHERE rn = 1
