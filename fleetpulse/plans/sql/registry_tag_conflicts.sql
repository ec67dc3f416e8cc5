SELECT upper(field_services_tag) AS tag_key, count(*) AS rows,
       count(DISTINCT field_services_tag) AS spellings, count(DISTINCT sku_id) AS sku_ids
FROM tag_registry GROUP BY 1 HAVING count(*) > 1
