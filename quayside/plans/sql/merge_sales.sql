-- Second delivery upserted into sales_clean: kept, updated and inserted rows.
WITH t AS (WITH valid AS (
  SELECT * FROM (SELECT * FROM raw_sales WHERE load_time < TIMESTAMP '2025-11-01 00:00:00')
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
), s AS (WITH valid AS (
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
)
SELECT t.sale_id, t.customer_id, t.product_id, t.store_id, t.sale_date, t.amount, t.discount_applied, t.region, t.data_source, t.last_updated, 'keep' AS action FROM t LEFT JOIN s ON s.sale_id = t.sale_id
WHERE s.sale_id IS NULL OR NOT coalesce(s.last_updated > t.last_updated, false)
UNION ALL
SELECT s.sale_id, s.customer_id, s.product_id, s.store_id, s.sale_date, s.amount, s.discount_applied, s.region, s.data_source, s.last_updated, 'update' AS action FROM s JOIN t ON s.sale_id = t.sale_id
WHERE coalesce(s.last_updated > t.last_updated, false)
UNION ALL
SELECT s.sale_id, s.customer_id, s.product_id, s.store_id, s.sale_date, s.amount, s.discount_applied, s.region, s.data_source, s.last_updated, 'insert' AS action FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.sale_id = s.sale_id)
