-- Routed files not already loaded with the same name and content checksum.
WITH routed AS (
  SELECT file_name, md5(content) AS checksum,
         CASE WHEN lower(file_name) LIKE '%sales%' THEN 'raw_sales'
              WHEN lower(file_name) LIKE '%customers%' THEN 'raw_customers' END AS target
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file_name, content
        FROM landing_files WHERE regexp_matches(path, '^landing/[^/]+\.csv$'))
)
SELECT file_name, target, checksum FROM routed r
WHERE target IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM file_load_log l WHERE l.file_name = r.file_name AND l.checksum = r.checksum)
