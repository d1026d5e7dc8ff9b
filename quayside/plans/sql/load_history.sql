-- The whole load log, newest load first, numbered.
SELECT row_number() OVER (ORDER BY load_time DESC, file_name ASC, checksum ASC NULLS LAST) AS position,
       file_name, checksum, load_time
FROM file_load_log
