-- uses: stage_downtime
SELECT supplier_id, CAST(SUM(cost_impact_usd) AS DOUBLE) AS total_shortage_cost_usd
FROM stage_downtime WHERE supplier_id IS NOT NULL GROUP BY supplier_id
