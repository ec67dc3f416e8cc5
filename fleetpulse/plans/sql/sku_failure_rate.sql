WITH tagged AS (
    SELECT DISTINCT ams_id, CAST(export_date AS DATE) - 1 AS day, upper(asset_tag) AS tag_key
    FROM asset_history WHERE status = 'Installed'
),
names AS (
    SELECT DISTINCT upper(r.field_services_tag) AS tag_key, t.name AS sku_type
    FROM tag_registry r JOIN sku_catalog s ON s.id = r.sku_id JOIN sku_types t ON t.id = s.sku_type_id
),
named AS (SELECT DISTINCT g.ams_id, g.day, n.sku_type FROM tagged g JOIN names n ON n.tag_key = g.tag_key),
dd AS (
    SELECT * FROM named
    UNION ALL
    SELECT DISTINCT ams_id, day, 'unknown' FROM tagged g
    WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.ams_id = g.ams_id AND n.day = g.day)
),
fail AS (SELECT DISTINCT ams_id, date AS day FROM screen_issue_daily WHERE ams_id IS NOT NULL)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, d.sku_type, count(*) AS installed_days,
       count(f.ams_id) AS failing_days, CAST(count(f.ams_id) AS DOUBLE) / count(*) AS failure_rate
FROM dd d LEFT JOIN fail f ON f.ams_id = d.ams_id AND f.day = d.day
GROUP BY 1, 2
