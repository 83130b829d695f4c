-- uses: machine_reliability, machine_risk_components
SELECT r.machine_id, r.line_id, r.machine_type, r.total_runs, r.total_failures,
       ROUND(r.mtbf_minutes, 1) AS mtbf_minutes, r.total_downtime_minutes,
       ROUND(100.0 * (CAST(0.30 AS DOUBLE) * COALESCE(c.mtbf_risk_norm, 0.0)
                          + CAST(0.30 AS DOUBLE) * COALESCE(c.downtime_freq_norm, 0.0)
                          + CAST(0.20 AS DOUBLE) * COALESCE(c.cycle_time_norm, 0.0)
                          + CAST(0.20 AS DOUBLE) * COALESCE(c.repair_history_norm, 0.0)), 1) AS machine_risk_score
FROM machine_reliability r JOIN machine_risk_components c ON r.machine_id = c.machine_id
