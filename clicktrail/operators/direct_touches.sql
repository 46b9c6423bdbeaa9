-- Page views with no referrer and no ad tag.
WITH touches AS ({{classify_touches}})
SELECT * FROM touches WHERE conversion_rawdata_type_code = 'CRT002'
