-- The latest wall-clock hour ('yyyy-MM-dd HH') of any ad click.
SELECT strftime(max(CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END), '%Y-%m-%d %H') AS h FROM ad_clicks
