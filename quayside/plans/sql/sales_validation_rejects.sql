-- Raw sales lines cleaning drops, with the first rule they break.
SELECT * FROM (
  SELECT *, CASE WHEN sale_id IS NULL THEN 'null_sale_id'
                 WHEN customer_id IS NULL THEN 'null_customer_id'
                 WHEN sale_date IS NULL THEN 'null_sale_date'
                 WHEN NOT coalesce(discount_applied > 0, false) THEN 'no_discount' END AS reason
  FROM raw_sales)
WHERE reason IS NOT NULL
