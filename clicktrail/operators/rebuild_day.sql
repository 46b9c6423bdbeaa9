-- Rebuilding the latest day of ad clicks: that day's touches.
SELECT t.* FROM ({{classify_touches}}) t, ({{latest_click_hour}}) h WHERE t.process_date = substr(h.h, 1, 10)
