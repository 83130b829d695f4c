-- uses: plant_benchmark, financial_totals, failure_rate_check, command_center_top_risks
SELECT (SELECT MAX(company_avg_oee) FROM plant_benchmark) AS company_avg_oee,
       t.total_downtime_cost_usd, t.total_scrap_cost_usd, t.total_lost_revenue_usd, t.recoverable_capacity_usd,
       (SELECT observed_failure_rate FROM failure_rate_check) AS observed_failure_rate,
       (SELECT entity_id FROM command_center_top_risks ORDER BY impact_rank, risk_type, entity_id LIMIT 1) AS top_risk_entity
FROM financial_totals t
