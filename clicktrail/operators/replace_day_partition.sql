-- The touch table read back after every period was written (one twice): dated touches with partition columns.
SELECT * FROM ({{touches_with_period}})
