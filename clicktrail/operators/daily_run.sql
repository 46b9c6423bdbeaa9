-- The daily run for the latest day of ad clicks: that day's rows of the daily link report.
SELECT r.* FROM ({{link_report_daily}}) r, ({{latest_click_hour}}) h WHERE r.report_date = substr(h.h, 1, 10)
