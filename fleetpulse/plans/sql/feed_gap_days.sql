WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM screen_issue_daily),
cal AS (SELECT CAST(d AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
fed AS (SELECT DISTINCT date FROM screen_issue_daily),
ex AS (SELECT CAST(export_date AS DATE) - 1 AS date, count(DISTINCT export_date) AS exports FROM asset_history GROUP BY 1)
SELECT c.date, f.date IS NULL AS feed_missing, e.date IS NULL AS export_missing,
       CAST(coalesce(e.exports, 0) AS BIGINT) AS exports
FROM cal c LEFT JOIN fed f ON f.date = c.date LEFT JOIN ex e ON e.date = c.date
WHERE f.date IS NULL OR e.date IS NULL
