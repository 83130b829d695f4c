-- uses: stage_runs
SELECT * FROM stage_runs WHERE line_id IS NULL
