WITH rows AS (
    SELECT DISTINCT CAST(batch_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
           supplier_id, supplier_name, region, lpi_score, tier, on_time_delivery_rate
    FROM supplier_extracts
), usable AS (
    SELECT * FROM rows QUALIFY COUNT(*) OVER (PARTITION BY supplier_id, ts) = 1
), prev AS (
    SELECT *,
           LAG(ts) OVER w AS p_ts,
           LAG(on_time_delivery_rate) OVER w AS p_rate,
           LAG(tier) OVER w AS p_tier,
           LAG(lpi_score) OVER w AS p_lpi
    FROM usable WINDOW w AS (PARTITION BY supplier_id ORDER BY ts)
), starts AS (
    SELECT * FROM prev
    WHERE p_ts IS NULL
       OR on_time_delivery_rate IS DISTINCT FROM p_rate
       OR tier IS DISTINCT FROM p_tier
       OR lpi_score IS DISTINCT FROM p_lpi
)
SELECT supplier_id, supplier_name, region, lpi_score, tier, on_time_delivery_rate,
       ts AS valid_from, LEAD(ts) OVER (PARTITION BY supplier_id ORDER BY ts) AS valid_to
FROM starts
