SELECT run_id, "date" AS run_date, shift, line_id, machine_id, work_order_id,
       CAST(planned_runtime_min AS INTEGER) AS planned_runtime_min,
       CAST(units_produced AS INTEGER) AS units_produced,
       CAST(units_defective AS INTEGER) AS units_defective,
       CAST(defect_rate AS DOUBLE) AS defect_rate
FROM fact_production_run
