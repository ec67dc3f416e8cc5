WITH today AS (SELECT max(date) AS t FROM screen_issue_daily),
record AS (SELECT DISTINCT ON (ams_id) * FROM asset_history ORDER BY export_date DESC),
failing AS (SELECT DISTINCT ams_id, date FROM screen_issue_daily)
SELECT r.ams_id, asset_tag, r.cmh_id,
       (SELECT max(ranking) FROM clinic_accounts AS a WHERE a.cmh_id = r.cmh_id) AS ranking, product,
       (SELECT min(y.name) FROM tag_registry AS g JOIN sku_catalog AS s ON s.id = g.sku_id JOIN sku_types AS y ON y.id = s.sku_type_id
        WHERE upper(g.field_services_tag) = upper(r.asset_tag)) AS sku_type,
       r.status AS exported_status, c.status AS current_status,
       (SELECT count(*) FROM failing AS f WHERE f.ams_id = r.ams_id AND f.date > t - 30) AS failing_days,
       (SELECT max(date) FROM failing AS f WHERE f.ams_id = r.ams_id) AS last_failure,
       -- the latest failing day without one before it, if the device fails today
       CASE WHEN (SELECT count(*) FROM failing AS f WHERE f.ams_id = r.ams_id AND f.date = t) > 0 THEN
         (SELECT max(f.date) FROM failing AS f LEFT JOIN failing AS e ON e.ams_id = f.ams_id AND e.date = f.date - 1
          WHERE f.ams_id = r.ams_id AND e.date IS NULL) END AS failing_since
FROM record AS r CROSS JOIN today LEFT JOIN asset_current AS c ON c.ams_id = r.ams_id
