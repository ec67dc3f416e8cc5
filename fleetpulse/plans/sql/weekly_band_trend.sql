WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
clinic_rank AS (SELECT cmh_id, max(ranking) AS ranking FROM clinic_accounts GROUP BY cmh_id),
dd AS (
    SELECT DISTINCT CASE WHEN r.ranking IS NULL THEN 'none' WHEN r.ranking < 5 THEN '1-5' ELSE '6-10' END AS band,
           asset_id, date
    FROM screen_issue_daily s LEFT JOIN clinic_rank r ON r.cmh_id = s.cmh_id, params p
    WHERE date <= p.t AND s.cmh_id IS NOT NULL
),
w AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week,
           band, count(*) AS failing_days
    FROM dd GROUP BY 1, 2
)
SELECT a.week, a.band, a.failing_days, CAST(coalesce(b.failing_days, 0) AS BIGINT) AS prev_failing_days,
       a.failing_days - coalesce(b.failing_days, 0) AS change
FROM w a LEFT JOIN w b ON b.band = a.band AND b.week = a.week - 7
