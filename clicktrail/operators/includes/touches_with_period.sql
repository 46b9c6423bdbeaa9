-- Dated touches with their partition columns log_date and log_hour.
SELECT *, process_date AS log_date,
       strftime(try_cast(log_date_time AS TIMESTAMP), '%H') AS log_hour
FROM ({{classify_touches}}) WHERE process_date IS NOT NULL
