WITH d AS (
    SELECT DISTINCT ams_id, CAST(export_date AS DATE) - 1 AS day, cmh_id FROM asset_history
    WHERE cmh_id IS NOT NULL
),
l AS (SELECT *, lag(cmh_id) OVER (PARTITION BY ams_id ORDER BY day, cmh_id) AS from_cmh_id FROM d)
SELECT ams_id, day AS move_day, from_cmh_id, cmh_id AS to_cmh_id FROM l
WHERE from_cmh_id IS NOT NULL AND from_cmh_id <> cmh_id
