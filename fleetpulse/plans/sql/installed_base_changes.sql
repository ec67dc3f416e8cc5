WITH days AS (SELECT DISTINCT CAST(export_date AS DATE) - 1 AS day FROM asset_history),
pairs AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM days),
inst AS (
    SELECT DISTINCT CAST(export_date AS DATE) - 1 AS day, product, ams_id FROM asset_history
    WHERE status = 'Installed'
),
added AS (
    SELECT p.day, i.product, count(*) AS n FROM pairs p JOIN inst i ON i.day = p.day
    WHERE p.prev_day IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM inst j WHERE j.day = p.prev_day AND j.ams_id = i.ams_id)
    GROUP BY 1, 2
),
dropped AS (
    SELECT p.day, j.product, count(*) AS n FROM pairs p JOIN inst j ON j.day = p.prev_day
    WHERE NOT EXISTS (
        SELECT 1 FROM inst i WHERE i.day = p.day AND i.ams_id = j.ams_id)
    GROUP BY 1, 2
)
SELECT coalesce(a.day, d.day) AS day, coalesce(a.product, d.product) AS product,
       CAST(coalesce(a.n, 0) AS BIGINT) AS added, CAST(coalesce(d.n, 0) AS BIGINT) AS dropped
FROM added a FULL OUTER JOIN dropped d ON a.day = d.day AND a.product IS NOT DISTINCT FROM d.product
