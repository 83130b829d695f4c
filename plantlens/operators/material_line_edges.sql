SELECT material_id, line_id, COUNT(*) AS events, MIN("date") AS first_date, MAX("date") AS last_date
FROM fact_material_shortage_downtime
WHERE material_id IS NOT NULL AND line_id IS NOT NULL
GROUP BY material_id, line_id
