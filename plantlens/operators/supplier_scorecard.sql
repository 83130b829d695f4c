-- uses: supplier_risk_score
WITH cut AS (
    SELECT * FROM supplier_risk_score ORDER BY supplier_risk_score DESC NULLS LAST, supplier_id ASC LIMIT 10
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY supplier_risk_score DESC NULLS LAST, supplier_id ASC) AS INTEGER) AS scorecard_rank,
       supplier_id, supplier_name, region, supplier_risk_score,
       CASE WHEN supplier_risk_score >= 70 THEN 'High' WHEN supplier_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       total_shortage_cost_usd,
       CASE WHEN supplier_risk_score >= 70 THEN 'Identify alternate vendor for critical materials'
            WHEN supplier_risk_score >= 40 THEN 'Renegotiate lead-time SLA / add buffer stock'
            ELSE 'Monitor -- no action needed' END AS recommended_action
FROM cut
