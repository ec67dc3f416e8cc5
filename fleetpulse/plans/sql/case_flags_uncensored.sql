WITH linked AS (
    SELECT s.*, lag(date) OVER w AS prev_date, lead(date) OVER w AS next_date
    FROM screen_issue_daily s
    WINDOW w AS (PARTITION BY asset_id ORDER BY date, loaded_at, ams_id, cmh_id,
                 device_type, issue_code, hours_offline)
),
gaps AS (
    SELECT *,
           CAST(trunc(date_diff('hour', CAST(date AS TIMESTAMP), CAST(prev_date AS TIMESTAMP)) / 24) AS BIGINT) AS x,
           CAST(trunc(date_diff('hour', CAST(date AS TIMESTAMP), CAST(next_date AS TIMESTAMP)) / 24) AS BIGINT) AS y
    FROM linked
)
SELECT date, asset_id, ams_id, cmh_id, device_type, issue_code, hours_offline, loaded_at,
       prev_date, x, CAST(CASE WHEN x IS NULL OR x <> -1 THEN 1 ELSE 0 END AS INTEGER) AS new_case,
       next_date, y, CAST(CASE WHEN y IS NULL OR y <> 1 THEN 1 ELSE 0 END AS INTEGER) AS closed_case
FROM gaps
