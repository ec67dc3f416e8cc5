SELECT date, issue_code, count(DISTINCT asset_id) AS failing_assets, count(*) AS rows,
       avg(hours_offline) AS mean_hours_offline
FROM screen_issue_daily GROUP BY date, issue_code
