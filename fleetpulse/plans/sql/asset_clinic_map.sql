SELECT asset_id, max(ams_id) AS ams_id, max(cmh_id) AS cmh_id
FROM screen_issue_daily GROUP BY asset_id
