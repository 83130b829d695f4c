-- uses: production_run_enriched, oee_daily, trend_fit, forecast_30day, machine_risk_score, supplier_risk_score, command_center_top_risks
SELECT 'production_run_enriched' AS mart_name, COUNT(*) AS row_count FROM production_run_enriched
UNION ALL
SELECT 'oee_daily' AS mart_name, COUNT(*) AS row_count FROM oee_daily
UNION ALL
SELECT 'forecast_30day' AS mart_name, COUNT(*) AS row_count FROM forecast_30day
UNION ALL
SELECT 'machine_risk_score' AS mart_name, COUNT(*) AS row_count FROM machine_risk_score
UNION ALL
SELECT 'supplier_risk_score' AS mart_name, COUNT(*) AS row_count FROM supplier_risk_score
UNION ALL
SELECT 'command_center_top_risks' AS mart_name, COUNT(*) AS row_count FROM command_center_top_risks
