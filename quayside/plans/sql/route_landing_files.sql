-- Discovered files with the raw table they load into.
SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%sales%' THEN 'raw_sales'
            WHEN lower(file_name) LIKE '%customers%' THEN 'raw_customers' END AS target
FROM (SELECT regexp_extract(path, '[^/]*$') AS file_name
      FROM landing_files WHERE regexp_matches(path, '^landing/[^/]+\.csv$'))
