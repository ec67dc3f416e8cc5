WITH latest AS (
    SELECT DISTINCT ON (ams_id) ams_id, status, export_date FROM asset_history
    ORDER BY ams_id, export_date DESC
)
SELECT c.ams_id, c.status AS current_status, l.status AS latest_status, l.export_date AS latest_export_date
FROM asset_current c JOIN latest l ON l.ams_id = c.ams_id
WHERE c.status IS DISTINCT FROM l.status
