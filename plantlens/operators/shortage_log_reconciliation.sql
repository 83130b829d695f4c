-- uses: derive_shortages
WITH d AS (SELECT downtime_id, MAX(duration_minutes) AS m FROM derive_shortages GROUP BY downtime_id),
     l AS (SELECT downtime_id, MAX(duration_minutes) AS m FROM fact_material_shortage_downtime GROUP BY downtime_id)
SELECT COALESCE(d.downtime_id, l.downtime_id) AS downtime_id,
       CASE WHEN l.downtime_id IS NULL THEN 'not_logged' ELSE 'not_derived' END AS status,
       CAST(d.m AS INTEGER) AS derived_minutes, CAST(l.m AS INTEGER) AS logged_minutes
FROM d FULL OUTER JOIN l ON d.downtime_id = l.downtime_id
WHERE d.downtime_id IS NULL OR l.downtime_id IS NULL
