WITH closed AS (
  WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
  days AS (
      SELECT asset_id, date, min(device_type) AS day_type, max(cmh_id) AS day_cmh
      FROM screen_issue_daily, params p
      WHERE date <= p.t
      GROUP BY asset_id, date
  ),
  islands AS (
      SELECT *, date - CAST(row_number() OVER (PARTITION BY asset_id ORDER BY date) AS INTEGER) AS grp
      FROM days
  ),
  runs AS (
      SELECT asset_id, min(date) AS start_date, max(date) AS end_date, max(day_cmh) AS cmh_id
      FROM islands GROUP BY asset_id, grp
  ),
  cases AS (
      SELECT r.asset_id, r.start_date, r.end_date,
             CAST(r.end_date - r.start_date + 1 AS INTEGER) AS length_days,
             r.end_date = p.t AS is_open, r.start_date = p.d0 AS left_censored,
             d.day_type AS start_type, r.cmh_id
      FROM runs r
      JOIN days d ON d.asset_id = r.asset_id AND d.date = r.start_date
      CROSS JOIN params p
  ),
  tickets AS (
      SELECT DISTINCT asset_name, completed_date, case_number, upper(trim(asset_name)) AS tag_key
      FROM closed_ticket_import WHERE completed_date IS NOT NULL
  ),
  tag_devices AS (SELECT DISTINCT upper(trim(asset_tag)) AS tag_key, ams_id FROM asset_history),
  feed_assets AS (SELECT DISTINCT ams_id, asset_id FROM screen_issue_daily WHERE ams_id IS NOT NULL),
  fitting AS (
      SELECT t.asset_name, t.completed_date, t.case_number, c.asset_id, c.start_date, c.end_date
      FROM tickets t
      JOIN tag_devices d ON d.tag_key = t.tag_key
      JOIN feed_assets f ON f.ams_id = d.ams_id
      JOIN cases c ON c.asset_id = f.asset_id
      WHERE c.end_date BETWEEN t.completed_date - 7 AND t.completed_date
  ),
  matched AS (
      SELECT DISTINCT ON (asset_name, completed_date, case_number)
             asset_name, completed_date, case_number, asset_id, start_date, end_date,
             CAST(completed_date - end_date AS INTEGER) AS days_to_close
      FROM fitting
      ORDER BY asset_name, completed_date, case_number, end_date DESC, asset_id
  )
  SELECT * FROM matched
), ready AS (
  SELECT *, (SELECT min(date - completed_date) FROM screen_issue_daily AS f
             WHERE f.asset_id = c.asset_id AND date > completed_date) AS after
  FROM closed AS c WHERE completed_date <= (SELECT max(date) FROM screen_issue_daily) - 30
)
SELECT CAST(date_trunc('month', completed_date) AS DATE) AS month, count(*) AS tickets, count_if(after <= 7) AS failed_7,
       count_if(after <= 30) AS failed_30, count_if(after <= 30) / count(*) AS failed_30_share
FROM ready GROUP BY ALL
