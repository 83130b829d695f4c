-- uses: command_center_top_risks
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY impact_rank, risk_type, entity_id) AS BIGINT) AS view_rank
FROM command_center_top_risks WHERE risk_type = 'Machine Risk'
