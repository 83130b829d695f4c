SELECT run_id, COUNT(*) AS occurrences FROM fact_production_run
WHERE run_id IS NOT NULL GROUP BY run_id HAVING COUNT(*) > 1
