WITH dev AS (
    SELECT DISTINCT ams_id, device_type FROM screen_issue_daily
    WHERE ams_id IS NOT NULL AND device_type IN ('AMP', 'LMP')
),
names AS (
    SELECT DISTINCT upper(r.field_services_tag) AS tag_key, t.name AS sku_type
    FROM tag_registry r JOIN sku_catalog s ON s.id = r.sku_id JOIN sku_types t ON t.id = s.sku_type_id
),
tags AS (SELECT DISTINCT ams_id, upper(asset_tag) AS tag_key FROM asset_history)
SELECT DISTINCT d.ams_id, d.device_type, n.sku_type
FROM dev d JOIN tags g ON g.ams_id = d.ams_id JOIN names n ON n.tag_key = g.tag_key
WHERE n.sku_type <> CASE d.device_type WHEN 'AMP' THEN 'ANDROID_MEDIA_PLAYER' ELSE 'LINUX_MEDIA_PLAYER' END
