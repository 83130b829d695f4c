-- uses: stage_deliveries
SELECT 'DT-MS-' || regexp_replace(d.delivery_id, '^DEL-', '') AS downtime_id,
       CAST(NULL AS VARCHAR) AS run_id, CAST(NULL AS VARCHAR) AS machine_id,
       d.actual_date AS downtime_date, 'MATERIAL_SHORTAGE' AS reason_code,
       CAST(d.delay_days * 60 AS INTEGER) AS duration_minutes,
       CAST(d.delay_days * 60 AS DOUBLE) * 95.0 AS cost_impact_usd,
       m.supplier_id, d.material_id, CAST(NULL AS VARCHAR) AS line_id
FROM stage_deliveries d JOIN dim_material m ON d.material_id = m.material_id
WHERE d.delay_days > 5 AND m.criticality_rank = 'Critical'
