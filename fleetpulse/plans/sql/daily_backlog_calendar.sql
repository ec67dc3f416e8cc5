WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
cal AS (
    SELECT CAST(d AS DATE) AS date, dt AS device_type
    FROM params p, generate_series(p.d0, p.t, INTERVAL 1 DAY) g(d), (VALUES ('AMP'), ('LMP')) v(dt)
),
counts AS (
    SELECT device_type, date, count(DISTINCT asset_id) AS failing_assets, count(*) AS rows
    FROM screen_issue_daily, params p
    WHERE device_type IN ('AMP', 'LMP') AND date BETWEEN p.d0 AND p.t
    GROUP BY device_type, date
),
backlog AS (
    SELECT c.device_type, c.date, CAST(coalesce(n.failing_assets, 0) AS BIGINT) AS failing_assets,
           CAST(coalesce(n.rows, 0) AS BIGINT) AS rows
    FROM cal c LEFT JOIN counts n ON c.device_type = n.device_type AND c.date = n.date
)
SELECT * FROM backlog
