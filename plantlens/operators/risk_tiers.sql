-- uses: risk_register
SELECT risk_type, entity_id, risk_score, CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier FROM risk_register
