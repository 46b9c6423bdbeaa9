-- Page views from a search portal with the decoded keyword.
WITH touches AS ({{classify_touches}})
SELECT * FROM touches WHERE conversion_rawdata_type_code = 'CRT005'
