SELECT downtime_id, run_id, machine_id, "date" AS downtime_date, reason_code,
       CAST(duration_minutes AS INTEGER) AS duration_minutes,
       CAST(cost_impact_usd AS DOUBLE) AS cost_impact_usd,
       CAST(NULL AS VARCHAR) AS supplier_id,
       CAST(NULL AS VARCHAR) AS material_id,
       CAST(NULL AS VARCHAR) AS line_id
FROM fact_downtime
UNION ALL
SELECT downtime_id, run_id, machine_id, "date" AS downtime_date, reason_code,
       CAST(duration_minutes AS INTEGER) AS duration_minutes,
       CAST(cost_impact_usd AS DOUBLE) AS cost_impact_usd,
       supplier_id, material_id, line_id
FROM fact_material_shortage_downtime
