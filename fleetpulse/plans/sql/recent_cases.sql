WITH params AS (SELECT max(date) AS t FROM screen_issue_daily)
SELECT DISTINCT ams_id, asset_id, cmh_id, date
FROM screen_issue_daily, params p
WHERE device_type = 'LMP' AND date BETWEEN p.t - 5 AND p.t
