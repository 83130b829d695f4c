-- uses: stage_downtime
WITH per_run AS (
    SELECT run_id, COUNT(*) AS events, CAST(COALESCE(SUM(duration_minutes), 0) AS BIGINT) AS minutes
    FROM stage_downtime WHERE run_id IS NOT NULL GROUP BY run_id
), joined AS (
    SELECT r.machine_id, r.run_id, r.planned_runtime_min, r.units_produced, p.events, p.minutes
    FROM fact_production_run r LEFT JOIN per_run p ON r.run_id = p.run_id
), stats AS (
    SELECT machine_id, COUNT(run_id) AS total_runs,
           CAST(COALESCE(SUM(events), 0) AS BIGINT) AS total_failures,
           CAST(SUM(planned_runtime_min) AS BIGINT) AS total_planned_minutes,
           CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS total_downtime_minutes,
           STDDEV_SAMP(units_produced) AS sd, AVG(units_produced) AS mean
    FROM joined GROUP BY machine_id
), rel AS (
    SELECT m.machine_id, m.line_id, m.machine_type,
           CAST(COALESCE(s.total_runs, 0) AS BIGINT) AS total_runs,
           CAST(COALESCE(s.total_failures, 0) AS BIGINT) AS total_failures,
           CAST(COALESCE(s.total_downtime_minutes, 0) AS BIGINT) AS total_downtime_minutes,
           CASE WHEN COALESCE(s.total_runs, 0) = 0 THEN NULL
                WHEN s.total_failures > 0 THEN CAST(s.total_planned_minutes AS DOUBLE) / CAST(s.total_failures AS DOUBLE)
                ELSE CAST(s.total_planned_minutes AS DOUBLE) END AS mtbf_minutes,
           CASE WHEN COALESCE(s.total_runs, 0) = 0 THEN NULL
                ELSE CAST(s.total_failures AS DOUBLE) / CAST(s.total_runs AS DOUBLE) END AS downtime_frequency,
           COALESCE(s.sd, 0.0) / NULLIF(s.mean, 0.0) AS cycle_time_cv
    FROM dim_machine m LEFT JOIN stats s ON m.machine_id = s.machine_id
), b AS (
    SELECT MIN(mtbf_minutes) AS lo1, MAX(mtbf_minutes) AS hi1,
           MIN(downtime_frequency) AS lo2, MAX(downtime_frequency) AS hi2,
           MIN(cycle_time_cv) AS lo3, MAX(cycle_time_cv) AS hi3,
           MIN(total_downtime_minutes) AS lo4, MAX(total_downtime_minutes) AS hi4
    FROM rel
), c AS (
    SELECT rel.*,
           CAST(1.0 AS DOUBLE) - CASE WHEN hi1 = lo1 THEN NULL ELSE (mtbf_minutes - lo1) / (hi1 - lo1) END AS mtbf_risk_norm,
           CASE WHEN hi2 = lo2 THEN NULL ELSE (downtime_frequency - lo2) / (hi2 - lo2) END AS downtime_freq_norm,
           CASE WHEN hi3 = lo3 THEN NULL ELSE (cycle_time_cv - lo3) / (hi3 - lo3) END AS cycle_time_norm,
           CASE WHEN hi4 = lo4 THEN NULL ELSE (CAST(total_downtime_minutes AS DOUBLE) - lo4) / (hi4 - lo4) END AS repair_history_norm
    FROM rel, b
)
SELECT c.machine_id, c.line_id, c.machine_type, c.total_runs, c.total_failures,
       ROUND(c.mtbf_minutes, 1) AS mtbf_minutes, c.total_downtime_minutes,
       ROUND(100.0 * (CAST(0.30 AS DOUBLE) * COALESCE(c.mtbf_risk_norm, 0.0)
                          + CAST(0.30 AS DOUBLE) * COALESCE(c.downtime_freq_norm, 0.0)
                          + CAST(0.20 AS DOUBLE) * COALESCE(c.cycle_time_norm, 0.0)
                          + CAST(0.20 AS DOUBLE) * COALESCE(c.repair_history_norm, 0.0)), 1) AS machine_risk_score
FROM c
