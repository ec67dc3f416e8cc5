WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
days AS (
    SELECT asset_id, date, min(device_type) AS day_type, max(cmh_id) AS day_cmh
    FROM screen_issue_daily, params p
    WHERE date <= p.t
    GROUP BY asset_id, date
),
starts AS (
    SELECT asset_id, date,
           CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > 2 THEN 1 ELSE 0 END AS s
    FROM days WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp
    FROM starts
)
SELECT asset_id, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       CAST(count(*) AS INTEGER) AS failing_days,
       max(date) = any_value(p.t) AS is_open
FROM numbered, params p GROUP BY asset_id, grp
