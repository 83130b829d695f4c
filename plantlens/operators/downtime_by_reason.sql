-- uses: price_downtime
WITH per AS (
    SELECT reason_code, COUNT(*) AS events,
           CAST(SUM(duration_minutes) AS BIGINT) AS downtime_minutes,
           SUM(recorded_cost_usd) AS downtime_cost_usd
    FROM price_downtime GROUP BY reason_code
), tot AS (
    SELECT SUM(downtime_cost_usd) AS total FROM per
)
SELECT per.reason_code, per.events, per.downtime_minutes, per.downtime_cost_usd,
       per.downtime_cost_usd / NULLIF(tot.total, 0) AS cost_share,
       CAST(ROW_NUMBER() OVER (ORDER BY per.downtime_cost_usd DESC NULLS LAST, per.reason_code ASC) AS INTEGER) AS cost_rank
FROM per, tot
