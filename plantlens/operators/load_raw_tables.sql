SELECT 'dim_plant' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE plant_id IS NULL) AS null_key_rows FROM dim_plant
UNION ALL
SELECT 'dim_line' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE line_id IS NULL) AS null_key_rows FROM dim_line
UNION ALL
SELECT 'dim_machine' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE machine_id IS NULL) AS null_key_rows FROM dim_machine
UNION ALL
SELECT 'dim_supplier' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE supplier_id IS NULL) AS null_key_rows FROM dim_supplier
UNION ALL
SELECT 'dim_material' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE material_id IS NULL) AS null_key_rows FROM dim_material
UNION ALL
SELECT 'dim_product' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_key_rows FROM dim_product
UNION ALL
SELECT 'dim_work_order' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE work_order_id IS NULL) AS null_key_rows FROM dim_work_order
UNION ALL
SELECT 'fact_production_run' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE run_id IS NULL) AS null_key_rows FROM fact_production_run
UNION ALL
SELECT 'fact_downtime' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE downtime_id IS NULL) AS null_key_rows FROM fact_downtime
UNION ALL
SELECT 'fact_supplier_delivery' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE delivery_id IS NULL) AS null_key_rows FROM fact_supplier_delivery
UNION ALL
SELECT 'fact_material_shortage_downtime' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE downtime_id IS NULL) AS null_key_rows FROM fact_material_shortage_downtime
UNION ALL
SELECT 'supplier_extracts' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE batch_ts IS NULL) AS null_key_rows FROM supplier_extracts
