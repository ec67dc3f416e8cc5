SELECT device_type, date,
       count(DISTINCT asset_id) FILTER (WHERE loaded_at < CAST(date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS first_open,
       count(DISTINCT asset_id) AS final_open,
       count(DISTINCT asset_id) - count(DISTINCT asset_id) FILTER (WHERE loaded_at < CAST(date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS restated
FROM screen_issue_daily GROUP BY device_type, date
