WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
linked AS (
    SELECT s.*,
           lag(date) OVER w AS prev_date,
           lead(date) OVER w AS next_date
    FROM screen_issue_daily s
    WINDOW w AS (PARTITION BY asset_id ORDER BY date, loaded_at, ams_id, cmh_id,
                 device_type, issue_code, hours_offline)
),
flags AS (
    SELECT date, asset_id, ams_id, cmh_id, device_type, issue_code, hours_offline, loaded_at,
           CAST(CASE WHEN date = p.d0 THEN 0
                     WHEN prev_date IS NULL OR date - prev_date <> 1 THEN 1
                     ELSE 0 END AS INTEGER) AS new_case,
           CAST(CASE WHEN (next_date IS NULL AND date <> p.t) OR next_date - date > 1 THEN 1
                     ELSE 0 END AS INTEGER) AS closed_case
    FROM linked, params p
)
SELECT * FROM flags
