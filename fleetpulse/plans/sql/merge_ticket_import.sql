SELECT case_number, asset_name, max(completed_date) AS completed_date
FROM closed_ticket_import
GROUP BY case_number, asset_name
