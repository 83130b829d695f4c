-- uses: stage_downtime
WITH events AS (
    SELECT run_id, 1 AS event, duration_minutes FROM stage_downtime WHERE run_id IS NOT NULL
), joined AS (
    SELECT r.machine_id, r.run_id, r.planned_runtime_min, r.units_produced, e.event, e.duration_minutes
    FROM fact_production_run r LEFT JOIN events e ON r.run_id = e.run_id
), stats AS (
    SELECT machine_id,
           COUNT(run_id) AS total_runs,
           COUNT(event) AS total_failures,
           CAST(SUM(planned_runtime_min) AS BIGINT) AS total_planned_minutes,
           CAST(COALESCE(SUM(duration_minutes), 0) AS BIGINT) AS total_downtime_minutes,
           STDDEV_SAMP(units_produced) AS sd,
           AVG(units_produced) AS mean
    FROM joined GROUP BY machine_id
)
SELECT m.machine_id, m.line_id, m.machine_type,
       CAST(COALESCE(s.total_runs, 0) AS BIGINT) AS total_runs,
       CAST(COALESCE(s.total_failures, 0) AS BIGINT) AS total_failures,
       s.total_planned_minutes,
       CAST(COALESCE(s.total_downtime_minutes, 0) AS BIGINT) AS total_downtime_minutes,
       CASE WHEN COALESCE(s.total_runs, 0) = 0 THEN NULL
            WHEN s.total_failures > 0 THEN CAST(s.total_planned_minutes AS DOUBLE) / CAST(s.total_failures AS DOUBLE)
            ELSE CAST(s.total_planned_minutes AS DOUBLE) END AS mtbf_minutes,
       CASE WHEN COALESCE(s.total_runs, 0) = 0 THEN NULL
            ELSE CAST(s.total_failures AS DOUBLE) / CAST(s.total_runs AS DOUBLE) END AS downtime_frequency,
       COALESCE(s.sd, 0.0) / NULLIF(s.mean, 0.0) AS cycle_time_cv
FROM dim_machine m LEFT JOIN stats s ON m.machine_id = s.machine_id
