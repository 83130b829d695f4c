-- uses: material_flow
WITH top AS (
    SELECT supplier_id FROM supplier_risk_score
    ORDER BY supplier_risk_score DESC NULLS LAST, total_shortage_cost_usd DESC NULLS LAST, supplier_id ASC
    LIMIT 1
)
SELECT f.* FROM material_flow f WHERE f.supplier_id IN (SELECT supplier_id FROM top)
