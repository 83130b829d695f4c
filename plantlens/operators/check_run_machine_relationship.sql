SELECT r.run_id, r.machine_id FROM fact_production_run r
WHERE r.machine_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_machine m WHERE m.machine_id = r.machine_id)
