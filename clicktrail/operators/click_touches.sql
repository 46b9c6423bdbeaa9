-- Every ad click as a touch.
WITH touches AS ({{classify_touches}})
SELECT * FROM touches WHERE conversion_rawdata_type_code = 'CRT006'
