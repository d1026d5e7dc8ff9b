-- Newest valid version of each sale; negative amounts become 0.00.
WITH valid AS (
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
