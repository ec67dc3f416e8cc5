SELECT i.case_number, count(*) AS rows, count(DISTINCT i.asset_name) AS asset_names,
       count(DISTINCT i.completed_date) AS completion_dates,
       bool_or(s.case_number IS NOT NULL) AS known
FROM closed_ticket_import i
LEFT JOIN (SELECT DISTINCT case_number FROM support_cases) s ON s.case_number = i.case_number
GROUP BY i.case_number
HAVING count(*) > 1 OR NOT bool_or(s.case_number IS NOT NULL)
