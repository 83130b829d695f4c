WITH e AS (SELECT COUNT(*) AS machine_events FROM fact_downtime),
     r AS (SELECT COUNT(*) AS runs FROM fact_production_run)
SELECT e.machine_events, r.runs,
       CAST(e.machine_events AS DOUBLE) / NULLIF(CAST(r.runs AS DOUBLE), 0) AS observed_failure_rate,
       CAST(0.0339 AS DOUBLE) AS target_failure_rate
FROM e, r
