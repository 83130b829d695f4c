SELECT supplier_id, COUNT(*) AS materials_sourced,
       COUNT(*) FILTER (WHERE criticality_rank = 'Critical') AS critical_materials_sourced
FROM dim_material GROUP BY supplier_id
