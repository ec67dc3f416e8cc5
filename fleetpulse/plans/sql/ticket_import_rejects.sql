WITH ticket AS (
  SELECT DISTINCT i.*, c.case_number IS NOT NULL AS has_case, c.cmh_id, upper(trim(i.asset_name)) AS tag
  FROM closed_ticket_import AS i LEFT JOIN support_cases AS c USING (case_number)
), device AS (SELECT DISTINCT cmh_id, asset_tag, upper(trim(asset_tag)) AS tag FROM asset_history)
SELECT asset_name, completed_date, case_number,
       CASE WHEN NOT has_case THEN 'unknown case' WHEN cmh_id IS NULL THEN 'case without clinic'
            WHEN tag NOT IN (SELECT tag FROM device) THEN 'unknown tag' WHEN spelled IS NULL THEN 'other clinic' ELSE 'spelling' END AS reason,
       spelled AS inventory_tag
FROM (SELECT *, (SELECT min(asset_tag) FROM device AS d WHERE d.tag = t.tag AND d.cmh_id = t.cmh_id) AS spelled
      FROM ticket AS t
      WHERE NOT EXISTS (SELECT 1 FROM device AS d WHERE d.cmh_id = t.cmh_id AND d.asset_tag = t.asset_name))
