-- Page views whose referrer carries UTM tags, with the tenant's channel.
WITH touches AS ({{classify_touches}})
SELECT * FROM touches WHERE conversion_rawdata_type_code = 'CRT004'
