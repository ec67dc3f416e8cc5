SELECT cmh_id, CAST(date_trunc('week', created_date) AS DATE) AS week, count(*) AS tickets,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Closed') AS unresolved
FROM support_cases GROUP BY 1, 2
