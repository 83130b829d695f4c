-- uses: stage_downtime
SELECT run_id,
       CAST(SUM(duration_minutes) AS BIGINT) AS downtime_minutes,
       CAST(SUM(cost_impact_usd) AS DOUBLE) AS downtime_cost_usd
FROM stage_downtime
WHERE run_id IS NOT NULL
GROUP BY run_id
