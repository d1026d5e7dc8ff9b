-- Delivery files directly in landing/ whose name ends with .csv.
SELECT regexp_extract(path, '[^/]*$') AS file_name, length, modified_at
FROM landing_files WHERE regexp_matches(path, '^landing/[^/]+\.csv$')
