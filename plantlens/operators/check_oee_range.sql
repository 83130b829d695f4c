-- uses: oee_daily
SELECT run_date, line_id, plant_id, oee FROM oee_daily
WHERE oee IS NOT NULL AND (oee < 0 OR oee > 1.0001)
