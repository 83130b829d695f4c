-- uses: supplier_risk_score
WITH top AS (
    SELECT supplier_id, total_shortage_cost_usd FROM supplier_risk_score
    ORDER BY supplier_risk_score DESC NULLS LAST, total_shortage_cost_usd DESC NULLS LAST, supplier_id ASC
    LIMIT 1
)
SELECT CAST(g.s AS INTEGER) AS severity_pct, top.supplier_id,
       CAST(g.s AS DOUBLE) / 100.0 * top.total_shortage_cost_usd AS impact_usd
FROM range(0, 101, 5) AS g(s) LEFT JOIN top ON TRUE
