SELECT delivery_id, supplier_id, material_id, scheduled_date, actual_date,
       CAST(delay_days AS INTEGER) AS delay_days,
       CAST(qty_ordered AS INTEGER) AS qty_ordered,
       CAST(qty_received AS INTEGER) AS qty_received,
       CASE WHEN delay_days = 0 THEN 1 ELSE 0 END AS is_on_time
FROM fact_supplier_delivery
