WITH events AS (
    SELECT l.plant_id, upper(regexp_replace(e.reason_code, '^\s+|\s+$', '', 'g')) AS reason_code,
           e.duration_minutes, e.cost_impact_usd
    FROM fact_downtime e
    LEFT JOIN dim_machine m ON m.machine_id = e.machine_id
    LEFT JOIN dim_line l ON l.line_id = m.line_id
), codes AS (
    SELECT plant_id, reason_code, COUNT(*) AS events,
           CAST(COALESCE(SUM(duration_minutes), 0) AS BIGINT) AS downtime_minutes,
           COALESCE(SUM(cost_impact_usd), 0) AS cost_usd
    FROM events GROUP BY plant_id, reason_code
)
SELECT *, ROW_NUMBER() OVER ranked AS cost_rank,
       cost_usd / NULLIF(SUM(cost_usd) OVER (PARTITION BY plant_id), 0) AS cost_share,
       SUM(cost_usd) OVER ranked / NULLIF(SUM(cost_usd) OVER (PARTITION BY plant_id), 0) AS cumulative_cost_share
FROM codes
WINDOW ranked AS (PARTITION BY plant_id ORDER BY cost_usd DESC, reason_code NULLS FIRST ROWS UNBOUNDED PRECEDING)
