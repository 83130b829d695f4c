-- uses: plant_benchmark, executive_kpis, machine_scorecard, material_flow, worst_line, oee_daily, forecast_30day, supplier_risk_score, financial_totals, command_center_top_risks
WITH kpis AS (
    SELECT measure, value FROM (SELECT * EXCLUDE (top_risk_entity) FROM executive_kpis)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (*))
), actual AS (
    SELECT line_id, run_date, oee FROM oee_daily WHERE line_id = (SELECT line_id FROM worst_line) ORDER BY run_date DESC LIMIT 30
), top_supplier AS (
    SELECT total_shortage_cost_usd AS cost FROM supplier_risk_score
    ORDER BY supplier_risk_score DESC NULLS LAST, total_shortage_cost_usd DESC NULLS LAST, supplier_id LIMIT 1
), figures(page, measure, entity_id, material_id, line_id, day, setting, value) AS (
    SELECT 'Plant Overview', 'avg_oee', plant_id, NULL, NULL, NULL, NULL, avg_oee FROM plant_benchmark
    UNION ALL SELECT 'Plant Overview', measure, NULL, NULL, NULL, NULL, NULL, value FROM kpis
    UNION ALL SELECT 'Machine Risk', 'machine_risk_score', machine_id, NULL, NULL, NULL, NULL, machine_risk_score FROM machine_scorecard
    UNION ALL SELECT 'Supplier Network', 'supplier_risk_score', supplier_id, material_id, line_id, NULL, NULL, supplier_risk_score FROM material_flow
    UNION ALL SELECT 'Forecast', 'oee', NULL, NULL, line_id, run_date, NULL, oee FROM actual
    UNION ALL SELECT 'Forecast', 'forecasted_oee', NULL, NULL, line_id, forecast_date, NULL, forecasted_oee
    FROM forecast_30day WHERE line_id = (SELECT line_id FROM worst_line)
    UNION ALL SELECT 'Scenario Simulator', 'impact_usd', NULL, NULL, NULL, NULL, s, s / 100.0 * (SELECT cost FROM top_supplier)
    FROM (VALUES (12), (33)) AS v(s)
    UNION ALL SELECT 'Scenario Simulator', 'value_usd', NULL, NULL, NULL, NULL, g, total_lost_revenue_usd / 1.5 * g / 100.0 * 8.0
    FROM (VALUES (0.7), (4.2)) AS v(g), financial_totals
    UNION ALL SELECT 'Scenario Simulator', 'lost_revenue_usd', NULL, NULL, NULL, NULL, h, h * 60.0 / 480.0 * 350.0 * 40.0
    FROM (VALUES (10), (30)) AS v(h)
    UNION ALL SELECT 'Top Risks', 'estimated_financial_impact_usd', entity_id, NULL, NULL, NULL, NULL, estimated_financial_impact_usd
    FROM command_center_top_risks WHERE risk_type = 'Supplier Risk'
)
SELECT page, measure, entity_id, material_id, line_id, CAST(day AS DATE) AS day, CAST(setting AS DOUBLE) AS setting,
       CAST(value AS DOUBLE) AS value
FROM figures
