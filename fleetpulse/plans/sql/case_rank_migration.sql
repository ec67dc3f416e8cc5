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
           d.day_type AS start_type, r.cmh_id,
           (SELECT day_cmh FROM days x WHERE x.asset_id = r.asset_id AND x.date = r.start_date) AS first_cmh_id,
           (SELECT day_cmh FROM days x WHERE x.asset_id = r.asset_id AND x.date = r.end_date) AS last_cmh_id
    FROM runs r
    JOIN days d ON d.asset_id = r.asset_id AND d.date = r.start_date
    CROSS JOIN params p
),
clinic_rank AS (SELECT cmh_id, max(ranking) AS ranking FROM clinic_accounts GROUP BY cmh_id)
SELECT c.asset_id, c.start_date, c.end_date, c.first_cmh_id, c.last_cmh_id,
       a.ranking AS first_ranking, b.ranking AS last_ranking
FROM cases c
LEFT JOIN clinic_rank a ON a.cmh_id = c.first_cmh_id
LEFT JOIN clinic_rank b ON b.cmh_id = c.last_cmh_id
WHERE a.ranking IS DISTINCT FROM b.ranking
