-- uses: supplier_risk_score
WITH edges AS (
    SELECT DISTINCT material_id, line_id FROM fact_material_shortage_downtime
    WHERE material_id IS NOT NULL AND line_id IS NOT NULL
)
SELECT DISTINCT s.supplier_id, s.supplier_name, s.supplier_risk_score,
       CASE WHEN s.supplier_risk_score >= 70 THEN 'High' WHEN s.supplier_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       m.material_id, m.material_name, m.criticality_rank, e.line_id, l.plant_id
FROM supplier_risk_score s
JOIN dim_material m ON m.supplier_id = s.supplier_id
JOIN edges e ON e.material_id = m.material_id
JOIN dim_line l ON l.line_id = e.line_id
