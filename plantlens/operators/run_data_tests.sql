-- uses: stage_runs, stage_downtime, stage_deliveries, oee_daily, machine_risk_score, supplier_risk_score
WITH t AS (
SELECT 'stage_runs' AS table_name, 'run_id' AS column_name, 'unique' AS test_name, (SELECT COUNT(*) FROM (SELECT run_id FROM stage_runs WHERE run_id IS NOT NULL GROUP BY run_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'stage_runs', 'run_id', 'not_null', (SELECT COUNT(*) FROM stage_runs WHERE run_id IS NULL)
UNION ALL
SELECT 'stage_runs', 'line_id', 'not_null', (SELECT COUNT(*) FROM stage_runs WHERE line_id IS NULL)
UNION ALL
SELECT 'stage_runs', 'line_id', 'relationships', (SELECT COUNT(*) FROM stage_runs x WHERE x.line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_line y WHERE y.line_id = x.line_id))
UNION ALL
SELECT 'stage_runs', 'machine_id', 'not_null', (SELECT COUNT(*) FROM stage_runs WHERE machine_id IS NULL)
UNION ALL
SELECT 'stage_runs', 'machine_id', 'relationships', (SELECT COUNT(*) FROM stage_runs x WHERE x.machine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_machine y WHERE y.machine_id = x.machine_id))
UNION ALL
SELECT 'stage_downtime' AS table_name, 'downtime_id' AS column_name, 'unique' AS test_name, (SELECT COUNT(*) FROM (SELECT downtime_id FROM stage_downtime WHERE downtime_id IS NOT NULL GROUP BY downtime_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'stage_downtime', 'downtime_id', 'not_null', (SELECT COUNT(*) FROM stage_downtime WHERE downtime_id IS NULL)
UNION ALL
SELECT 'stage_downtime', 'duration_minutes', 'not_null', (SELECT COUNT(*) FROM stage_downtime WHERE duration_minutes IS NULL)
UNION ALL
SELECT 'stage_deliveries' AS table_name, 'delivery_id' AS column_name, 'unique' AS test_name, (SELECT COUNT(*) FROM (SELECT delivery_id FROM stage_deliveries WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'stage_deliveries', 'delivery_id', 'not_null', (SELECT COUNT(*) FROM stage_deliveries WHERE delivery_id IS NULL)
UNION ALL
SELECT 'stage_deliveries', 'supplier_id', 'not_null', (SELECT COUNT(*) FROM stage_deliveries WHERE supplier_id IS NULL)
UNION ALL
SELECT 'stage_deliveries', 'supplier_id', 'relationships', (SELECT COUNT(*) FROM stage_deliveries x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier y WHERE y.supplier_id = x.supplier_id))
UNION ALL
SELECT 'stage_deliveries', 'delay_days', 'not_null', (SELECT COUNT(*) FROM stage_deliveries WHERE delay_days IS NULL)
UNION ALL
SELECT 'oee_daily', 'oee', 'not_null', (SELECT COUNT(*) FROM oee_daily WHERE oee IS NULL)
UNION ALL
SELECT 'oee_daily', 'oee', 'accepted_range', (SELECT COUNT(*) FROM oee_daily WHERE oee IS NOT NULL AND (oee < 0 OR oee > 1.0001))
UNION ALL
SELECT 'machine_risk_score' AS table_name, 'machine_id' AS column_name, 'unique' AS test_name, (SELECT COUNT(*) FROM (SELECT machine_id FROM machine_risk_score WHERE machine_id IS NOT NULL GROUP BY machine_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'machine_risk_score', 'machine_id', 'not_null', (SELECT COUNT(*) FROM machine_risk_score WHERE machine_id IS NULL)
UNION ALL
SELECT 'machine_risk_score', 'machine_risk_score', 'accepted_range', (SELECT COUNT(*) FROM machine_risk_score WHERE machine_risk_score IS NOT NULL AND (machine_risk_score < 0 OR machine_risk_score > 100))
UNION ALL
SELECT 'supplier_risk_score' AS table_name, 'supplier_id' AS column_name, 'unique' AS test_name, (SELECT COUNT(*) FROM (SELECT supplier_id FROM supplier_risk_score WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'supplier_risk_score', 'supplier_id', 'not_null', (SELECT COUNT(*) FROM supplier_risk_score WHERE supplier_id IS NULL)
UNION ALL
SELECT 'supplier_risk_score', 'supplier_risk_score', 'accepted_range', (SELECT COUNT(*) FROM supplier_risk_score WHERE supplier_risk_score IS NOT NULL AND (supplier_risk_score < 0 OR supplier_risk_score > 100))
)
SELECT table_name, column_name, test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
