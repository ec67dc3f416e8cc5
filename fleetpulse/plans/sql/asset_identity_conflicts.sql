SELECT asset_id, count(DISTINCT ams_id) AS ams_ids, count(DISTINCT device_type) AS device_types,
       count(DISTINCT cmh_id) AS cmh_ids, min(date) AS first_date, max(date) AS last_date
FROM screen_issue_daily GROUP BY asset_id
HAVING count(DISTINCT ams_id) > 1 OR count(DISTINCT device_type) > 1 OR count(DISTINCT cmh_id) > 1
