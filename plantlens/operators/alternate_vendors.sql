-- uses: supplier_risk_score
SELECT m.material_id, m.category, m.supplier_id, s.supplier_risk_score,
       c.supplier_id AS candidate_id, c.supplier_risk_score AS candidate_risk_score,
       ROW_NUMBER() OVER (PARTITION BY m.material_id ORDER BY c.supplier_risk_score, c.supplier_id) AS candidate_rank
FROM (SELECT DISTINCT material_id, category, supplier_id FROM dim_material WHERE criticality_rank = 'Critical') m
JOIN supplier_risk_score s ON s.supplier_id = m.supplier_id AND s.supplier_risk_score >= 70
JOIN supplier_risk_score c ON c.supplier_risk_score < 70
 AND EXISTS (SELECT 1 FROM dim_material o WHERE o.supplier_id = c.supplier_id AND o.category = m.category)
