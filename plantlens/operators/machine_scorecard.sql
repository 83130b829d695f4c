-- uses: machine_risk_score
WITH cut AS (
    SELECT * FROM machine_risk_score ORDER BY machine_risk_score DESC NULLS LAST, machine_id ASC LIMIT 10
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY machine_risk_score DESC NULLS LAST, machine_id ASC) AS INTEGER) AS scorecard_rank,
       machine_id, line_id, machine_type, machine_risk_score,
       CASE WHEN machine_risk_score >= 70 THEN 'High' WHEN machine_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       total_downtime_minutes,
       CASE WHEN machine_risk_score >= 80 THEN 'Schedule maintenance within 48 hours'
            WHEN machine_risk_score >= 50 THEN 'Add to next scheduled maintenance window'
            ELSE 'Monitor -- no action needed' END AS recommended_action
FROM cut
