WITH runs AS (
    SELECT DISTINCT * FROM fact_production_run
), days AS (
    SELECT work_order_id, date,
           SUM(CASE WHEN units_produced IS NULL THEN 0 ELSE units_produced - COALESCE(units_defective, 0) END) AS good
    FROM runs GROUP BY work_order_id, date
), running AS (
    SELECT *, SUM(good) OVER (PARTITION BY work_order_id ORDER BY date NULLS LAST ROWS UNBOUNDED PRECEDING) AS so_far
    FROM days
), orders AS (
    SELECT *, (SELECT COALESCE(SUM(good), 0) FROM days d WHERE d.work_order_id = o.work_order_id) AS made,
           (SELECT MIN(date) FROM running r
            WHERE r.work_order_id = o.work_order_id AND r.so_far >= o.planned_qty) AS done,
           regexp_replace(priority, '^\s+|\s+$', '', 'g') AS p
    FROM dim_work_order o
)
SELECT work_order_id, customer_order_id, product_id, upper(substr(p, 1, 1)) || lower(substr(p, 2)) AS priority,
       planned_qty, due_date, CAST(made AS BIGINT) AS good_units,
       CASE WHEN planned_qty IS NOT NULL THEN CAST(GREATEST(planned_qty - made, 0) AS BIGINT) END AS shortfall_units,
       done AS completed_date, CAST(date_diff('day', due_date, done) AS INT) AS days_late
FROM orders
