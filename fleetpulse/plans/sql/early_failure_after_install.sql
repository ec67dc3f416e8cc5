WITH days AS (
    SELECT ams_id, CAST(export_date AS DATE) - 1 AS day, status FROM asset_history
),
per_device AS (
    SELECT ams_id, min(day) AS first_day,
           min(day) FILTER (WHERE status = 'Installed') AS install_day
    FROM days GROUP BY ams_id
),
installs AS (SELECT ams_id, install_day FROM per_device WHERE install_day > first_day),
failures AS (
    SELECT i.ams_id, min(s.date) AS first_failure
    FROM installs i JOIN screen_issue_daily s ON s.ams_id = i.ams_id AND s.date >= i.install_day
    GROUP BY i.ams_id
),
joined AS (
    SELECT i.install_day, CAST(f.first_failure - i.install_day AS INTEGER) AS d
    FROM installs i LEFT JOIN failures f ON f.ams_id = i.ams_id
),
ranked AS (
    SELECT *, CAST(date_trunc('month', install_day) AS DATE) AS install_month,
           row_number() OVER (PARTITION BY date_trunc('month', install_day) ORDER BY d NULLS LAST) AS rn,
           count(d) OVER (PARTITION BY date_trunc('month', install_day)) AS n
    FROM joined
)
SELECT install_month, count(*) AS installs,
       count(*) FILTER (WHERE d <= 7) AS failed_within_7d,
       count(*) FILTER (WHERE d <= 30) AS failed_within_30d,
       CAST(min(d) FILTER (WHERE d IS NOT NULL AND rn >= ceil(0.5 * n)) AS INTEGER) AS median_days_to_failure
FROM ranked GROUP BY install_month
