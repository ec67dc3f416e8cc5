SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
       CAST(max(CAST((loaded_at AT TIME ZONE 'UTC') AS DATE) - date) AS INTEGER) AS max_delay_days
FROM screen_issue_daily GROUP BY date
