SELECT CAST(export_date AS DATE) - 1 AS day, product, count(DISTINCT ams_id) AS installed,
       count(DISTINCT cmh_id) AS clinics
FROM asset_history WHERE status = 'Installed' GROUP BY 1, 2
