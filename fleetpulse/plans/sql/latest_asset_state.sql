SELECT DISTINCT ON (ams_id) ams_id, export_date, cmh_id, asset_tag, product, status
FROM asset_history ORDER BY ams_id, export_date DESC
