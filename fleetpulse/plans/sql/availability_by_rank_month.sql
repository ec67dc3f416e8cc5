WITH inst AS (
    SELECT ams_id, CAST(export_date AS DATE) - 1 AS day, max(cmh_id) AS cmh_id
    FROM asset_history WHERE status = 'Installed' GROUP BY 1, 2
),
fail AS (SELECT DISTINCT ams_id, date AS day FROM screen_issue_daily WHERE ams_id IS NOT NULL),
clinic_rank AS (SELECT cmh_id, max(ranking) AS ranking FROM clinic_accounts GROUP BY cmh_id)
SELECT CAST(date_trunc('month', i.day) AS DATE) AS month, r.ranking,
       count(*) AS installed_days, count(f.ams_id) AS failing_days,
       1 - CAST(count(f.ams_id) AS DOUBLE) / count(*) AS availability
FROM inst i LEFT JOIN fail f ON f.ams_id = i.ams_id AND f.day = i.day
LEFT JOIN clinic_rank r ON r.cmh_id = i.cmh_id
GROUP BY 1, 2
