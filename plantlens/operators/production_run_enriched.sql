-- uses: downtime_by_run
SELECT r.run_id,
       r."date" AS run_date,
       r.shift,
       r.line_id,
       l.plant_id,
       r.machine_id,
       r.work_order_id,
       CAST(r.planned_runtime_min AS INTEGER) AS planned_runtime_min,
       CAST(COALESCE(d.downtime_minutes, 0) AS BIGINT) AS downtime_minutes,
       CAST(r.planned_runtime_min - COALESCE(d.downtime_minutes, 0) AS BIGINT) AS actual_runtime_min,
       CAST(r.units_produced AS INTEGER) AS units_produced,
       CAST(r.units_defective AS INTEGER) AS units_defective,
       CAST(r.defect_rate AS DOUBLE) AS defect_rate,
       CAST(COALESCE(d.downtime_cost_usd, 0.0) AS DOUBLE) AS downtime_cost_usd
FROM fact_production_run r
LEFT JOIN dim_line l ON r.line_id = l.line_id
LEFT JOIN downtime_by_run d ON r.run_id = d.run_id
