-- uses: material_flow, work_order_fulfilment
SELECT w.work_order_id, w.customer_order_id, w.priority, w.due_date, w.shortfall_units, f.supplier_id, f.supplier_name,
       f.supplier_risk_score, count(DISTINCT f.line_id) AS lines_exposed, count(DISTINCT f.material_id) AS materials_exposed
FROM work_order_fulfilment w
JOIN fact_production_run r ON r.work_order_id = w.work_order_id
JOIN material_flow f ON f.line_id = r.line_id
WHERE w.shortfall_units > 0 AND f.risk_tier = 'High'
GROUP BY ALL
