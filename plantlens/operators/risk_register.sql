-- uses: machine_risk_score, supplier_risk_score
SELECT 'Machine Risk' AS risk_type, machine_id AS entity_id,
       machine_type || ' ' || machine_id || ' (Line ' || line_id || ')' AS description,
       machine_risk_score AS risk_score,
       CAST(total_downtime_minutes AS DOUBLE) * 65.0 AS estimated_financial_impact_usd,
       CASE WHEN machine_risk_score >= 80 THEN 'Schedule maintenance within 48 hours'
            WHEN machine_risk_score >= 50 THEN 'Add to next scheduled maintenance window'
            ELSE 'Monitor -- no action needed' END AS recommended_action
FROM machine_risk_score
UNION ALL
SELECT 'Supplier Risk', supplier_id, supplier_name || ' (' || region || ')',
       supplier_risk_score, total_shortage_cost_usd,
       CASE WHEN supplier_risk_score >= 70 THEN 'Identify alternate vendor for critical materials'
            WHEN supplier_risk_score >= 40 THEN 'Renegotiate lead-time SLA / add buffer stock'
            ELSE 'Monitor -- no action needed' END
FROM supplier_risk_score
