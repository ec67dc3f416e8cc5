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
recent AS (
    SELECT asset_id, count(*) AS cases FROM cases, params p
    WHERE start_date BETWEEN p.t - 29 AND p.t GROUP BY asset_id HAVING count(*) >= 3
),
fdays AS (
    SELECT asset_id, count(DISTINCT date) FILTER (WHERE date >= p.t - 29) AS failing_days,
           max(date) AS last_failure
    FROM screen_issue_daily, params p WHERE date <= p.t GROUP BY asset_id
)
SELECT r.asset_id, r.cases, f.failing_days, f.last_failure
FROM recent r LEFT JOIN fdays f ON f.asset_id = r.asset_id
