-- uses: machine_reliability
WITH b AS (
    SELECT MIN(mtbf_minutes) AS lo1, MAX(mtbf_minutes) AS hi1,
           MIN(downtime_frequency) AS lo2, MAX(downtime_frequency) AS hi2,
           MIN(cycle_time_cv) AS lo3, MAX(cycle_time_cv) AS hi3,
           MIN(total_downtime_minutes) AS lo4, MAX(total_downtime_minutes) AS hi4
    FROM machine_reliability
)
SELECT machine_id,
       CAST(1.0 AS DOUBLE) - CASE WHEN hi1 = lo1 THEN NULL ELSE (mtbf_minutes - lo1) / (hi1 - lo1) END AS mtbf_risk_norm,
       CASE WHEN hi2 = lo2 THEN NULL ELSE (downtime_frequency - lo2) / (hi2 - lo2) END AS downtime_freq_norm,
       CASE WHEN hi3 = lo3 THEN NULL ELSE (cycle_time_cv - lo3) / (hi3 - lo3) END AS cycle_time_norm,
       CASE WHEN hi4 = lo4 THEN NULL ELSE (CAST(total_downtime_minutes AS DOUBLE) - lo4) / (hi4 - lo4) END AS repair_history_norm
FROM machine_reliability, b
