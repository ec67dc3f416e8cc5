WITH params AS (SELECT min(date) AS d0, max(date) AS t FROM screen_issue_daily),
c AS (
    SELECT cmh_id, count(DISTINCT (asset_id, date)) AS downtime_days, count(DISTINCT asset_id) AS failing_assets
    FROM screen_issue_daily, params p
    WHERE cmh_id IS NOT NULL AND date BETWEEN p.t - 29 AND p.t GROUP BY cmh_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY downtime_days DESC, cmh_id) AS INTEGER) AS rank,
           cmh_id, downtime_days, failing_assets
    FROM c
) WHERE rank <= 20
