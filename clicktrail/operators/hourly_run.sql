-- The hourly run for the latest hour of ad clicks: that hour's rows of the hourly link report.
SELECT r.* FROM ({{link_report_hourly}}) r, ({{latest_click_hour}}) h
WHERE r.report_date || ' ' || r.report_hour = h.h
