WITH d AS (
    SELECT DISTINCT ams_id, CAST(export_date AS DATE) - 1 AS day, cmh_id, asset_tag, product, status
    FROM asset_history
),
s AS (
    SELECT *, CASE WHEN lag(day) OVER w IS NULL
                     OR cmh_id IS DISTINCT FROM lag(cmh_id) OVER w
                     OR asset_tag IS DISTINCT FROM lag(asset_tag) OVER w
                     OR product IS DISTINCT FROM lag(product) OVER w
                     OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS st
    FROM d WINDOW w AS (PARTITION BY ams_id ORDER BY day, cmh_id, asset_tag, product, status)
),
n AS (SELECT *, sum(st) OVER (PARTITION BY ams_id ORDER BY day, cmh_id, asset_tag, product, status ROWS UNBOUNDED PRECEDING) AS iv FROM s)
SELECT ams_id, min(day) AS valid_from, max(day) AS valid_to, cmh_id, asset_tag, product, status,
       count(DISTINCT day) AS days
FROM n GROUP BY ams_id, iv, cmh_id, asset_tag, product, status
