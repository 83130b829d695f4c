-- uses: risk_register
WITH cut AS (
    SELECT * FROM risk_register
    WHERE risk_score > 0 OR estimated_financial_impact_usd > 0
    ORDER BY estimated_financial_impact_usd DESC NULLS LAST, risk_type ASC, entity_id ASC
    LIMIT 10
), ranked AS (
    SELECT *, RANK() OVER (ORDER BY estimated_financial_impact_usd DESC NULLS LAST) AS rk FROM cut
)
SELECT risk_type, entity_id, description, ROUND(risk_score, 1) AS risk_score,
       ROUND(estimated_financial_impact_usd, 0) AS estimated_financial_impact_usd,
       recommended_action, CAST(rk AS BIGINT) AS impact_rank
FROM ranked
