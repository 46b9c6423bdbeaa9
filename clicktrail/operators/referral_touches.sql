-- Page views referred by another site that is not a search portal.
WITH touches AS ({{classify_touches}})
SELECT * FROM touches WHERE conversion_rawdata_type_code = 'CRT003'
