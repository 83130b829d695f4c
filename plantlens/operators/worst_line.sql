-- uses: oee_daily
SELECT line_id, AVG(oee) AS avg_oee, COUNT(*) AS days FROM oee_daily
WHERE line_id IS NOT NULL AND oee IS NOT NULL
GROUP BY line_id ORDER BY avg_oee ASC, line_id ASC LIMIT 1
