-- uses: supplier_features, supplier_risk_components
SELECT f.supplier_id, f.supplier_name, f.region, f.lpi_score, f.tier,
       ROUND(f.late_rate, 3) AS observed_late_rate,
       f.critical_materials_sourced,
       ROUND(f.total_shortage_cost_usd, 2) AS total_shortage_cost_usd,
       ROUND(100.0 * (CAST(0.35 AS DOUBLE) * COALESCE(c.late_rate_norm, 0.0)
                      + CAST(0.25 AS DOUBLE) * COALESCE(c.variability_norm, 0.0)
                      + CAST(0.20 AS DOUBLE) * COALESCE(c.dependency_norm, 0.0)
                      + CAST(0.20 AS DOUBLE) * COALESCE(c.impact_norm, 0.0)), 1) AS supplier_risk_score
FROM supplier_features f JOIN supplier_risk_components c ON f.supplier_id = c.supplier_id
