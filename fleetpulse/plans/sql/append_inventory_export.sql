SELECT export_date, ams_id, cmh_id, asset_tag, product, status
FROM asset_history
