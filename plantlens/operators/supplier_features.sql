-- uses: delivery_stats, supplier_dependency, shortage_impact
SELECT s.*,
       COALESCE(d.late_rate, 0.0) AS late_rate,
       COALESCE(d.delay_days_stddev, 0.0) AS delay_days_stddev,
       CAST(COALESCE(p.critical_materials_sourced, 0) AS BIGINT) AS critical_materials_sourced,
       COALESCE(i.total_shortage_cost_usd, 0.0) AS total_shortage_cost_usd
FROM dim_supplier s
LEFT JOIN delivery_stats d ON s.supplier_id = d.supplier_id
LEFT JOIN supplier_dependency p ON s.supplier_id = p.supplier_id
LEFT JOIN shortage_impact i ON s.supplier_id = i.supplier_id
