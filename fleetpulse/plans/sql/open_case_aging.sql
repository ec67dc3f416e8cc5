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
today AS (
    SELECT asset_id, max(device_type) AS device_type
    FROM screen_issue_daily, params p WHERE date = p.t GROUP BY asset_id
),
aged AS (
    SELECT d.device_type, CAST(p.t - c.start_date + 1 AS INTEGER) AS age, c.left_censored
    FROM cases c CROSS JOIN params p LEFT JOIN today d ON d.asset_id = c.asset_id
    WHERE c.is_open
)
SELECT device_type,
       CASE WHEN age <= 1 THEN '1' WHEN age <= 3 THEN '2-3' WHEN age <= 7 THEN '4-7'
            WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_bucket,
       count(*) AS open_cases, count(*) FILTER (WHERE left_censored) AS left_censored_cases
FROM aged GROUP BY 1, 2
