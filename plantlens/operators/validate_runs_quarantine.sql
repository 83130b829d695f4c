WITH r AS (
    SELECT f.*, COUNT(*) OVER (PARTITION BY run_id) AS copies FROM fact_production_run f
)
SELECT DISTINCT run_id, reason FROM (
    SELECT run_id, 'null_run_id' AS reason FROM r WHERE run_id IS NULL
    UNION ALL SELECT run_id, 'null_line' FROM r WHERE line_id IS NULL
    UNION ALL SELECT run_id, 'unknown_line' FROM r
        WHERE line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_line l WHERE l.line_id = r.line_id)
    UNION ALL SELECT run_id, 'null_machine' FROM r WHERE machine_id IS NULL
    UNION ALL SELECT run_id, 'unknown_machine' FROM r
        WHERE machine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_machine m WHERE m.machine_id = r.machine_id)
    UNION ALL SELECT run_id, 'null_units' FROM r WHERE units_produced IS NULL
    UNION ALL SELECT run_id, 'defective_above_produced' FROM r WHERE units_defective > units_produced
    UNION ALL SELECT run_id, 'repeated_run_id' FROM r WHERE run_id IS NOT NULL AND copies > 1
) reasons
