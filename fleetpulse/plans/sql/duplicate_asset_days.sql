WITH d AS (SELECT DISTINCT * FROM screen_issue_daily),
nd AS (SELECT asset_id, date, count(*) AS distinct_rows FROM d GROUP BY 1, 2),
n AS (
    SELECT asset_id, date, count(*) AS rows, count(DISTINCT loaded_at) AS loads
    FROM screen_issue_daily GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT n.asset_id, n.date, n.rows, n.loads, nd.distinct_rows, n.rows - nd.distinct_rows AS exact_repeats
FROM n JOIN nd ON nd.asset_id = n.asset_id AND nd.date = n.date
