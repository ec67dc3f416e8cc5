WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
days AS (
    SELECT asset_id, date, min(device_type) AS day_type, max(cmh_id) AS day_cmh
    FROM screen_issue_daily, params p
    WHERE date <= p.t
    GROUP BY asset_id, date
),
islands AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY asset_id ORDER BY date) AS INTEGER) AS grp
    FROM days
),
runs AS (
    SELECT asset_id, min(date) AS start_date, max(date) AS end_date, max(day_cmh) AS cmh_id
    FROM islands GROUP BY asset_id, grp
),
cases AS (
    SELECT r.asset_id, r.start_date, r.end_date,
           CAST(r.end_date - r.start_date + 1 AS INTEGER) AS length_days,
           r.end_date = p.t AS is_open, r.start_date = p.d0 AS left_censored,
           d.day_type AS start_type, r.cmh_id
    FROM runs r
    JOIN days d ON d.asset_id = r.asset_id AND d.date = r.start_date
    CROSS JOIN params p
),
closed AS (
    SELECT start_type AS device_type, CAST(date_trunc('month', end_date) AS DATE) AS close_month,
           length_days
    FROM cases WHERE NOT is_open AND NOT left_censored
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_type, close_month ORDER BY length_days) AS rn,
           count(*) OVER (PARTITION BY device_type, close_month) AS n
    FROM closed
)
SELECT device_type, close_month, count(*) AS cases, avg(length_days) AS mean_days,
       CAST(min(length_days) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS median_days,
       CAST(min(length_days) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90_days,
       CAST(max(length_days) AS INTEGER) AS max_days
FROM ranked GROUP BY device_type, close_month
