-- Raw customer lines cleaning drops, with the first rule they break.
SELECT * FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                 WHEN first_name IS NULL THEN 'null_first_name'
                 WHEN last_name IS NULL THEN 'null_last_name'
                 WHEN email IS NULL THEN 'null_email'
                 WHEN registration_date IS NULL THEN 'null_registration_date' END AS reason
  FROM raw_customers)
WHERE reason IS NOT NULL
