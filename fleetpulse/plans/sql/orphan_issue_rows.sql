SELECT i.date, count(*) AS rows,
       count(*) FILTER (WHERE a.ams_id IS NULL) AS no_asset,
       count(*) FILTER (WHERE a.ams_id IS NOT NULL AND (a.status IS NULL OR a.status <> 'Installed')) AS not_installed,
       count(*) FILTER (WHERE c.cmh_id IS NULL) AS no_account
FROM screen_issue_daily i
LEFT JOIN asset_current a ON a.ams_id = i.ams_id
LEFT JOIN (SELECT DISTINCT cmh_id FROM clinic_accounts) c ON c.cmh_id = i.cmh_id
GROUP BY i.date
