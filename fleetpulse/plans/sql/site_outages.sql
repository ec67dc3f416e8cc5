WITH installed AS (
  SELECT ams_id, CAST(export_date AS DATE) - 1 AS day, max(cmh_id) AS cmh_id FROM asset_history WHERE status = 'Installed' GROUP BY ALL
), device_day AS (
  SELECT *, (ams_id, day) IN (SELECT (ams_id, date) FROM screen_issue_daily WHERE ams_id IS NOT NULL) AS failing
  FROM installed WHERE cmh_id IS NOT NULL
), down AS (
  SELECT cmh_id, day FROM device_day GROUP BY ALL HAVING count_if(failing) >= 2 AND count_if(failing) >= 0.5 * count(*)
), numbered AS (
  SELECT cmh_id, day, sum(CASE WHEN day = before + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY cmh_id ORDER BY day) AS run
  FROM (SELECT *, lag(day) OVER (PARTITION BY cmh_id ORDER BY day) AS before FROM down)
)
SELECT cmh_id, min(day) AS start_date, max(day) AS end_date, CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
       count(DISTINCT ams_id) AS devices, count(*) AS lost_device_days
FROM numbered JOIN device_day USING (cmh_id, day) WHERE failing GROUP BY cmh_id, run
