SELECT date, asset_id, ams_id, cmh_id, device_type, issue_code, hours_offline, loaded_at
FROM screen_issue_daily
WHERE date IS NOT NULL AND asset_id IS NOT NULL
