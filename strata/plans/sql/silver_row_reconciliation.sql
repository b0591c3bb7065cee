SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS raw_rows, (SELECT count(*) FROM silver_customers) AS silver_rows, CAST((SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM crm_cust_info) - (SELECT count(*) FROM silver_customers) - CAST((SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS BIGINT) AS dropped_superseded
UNION ALL
SELECT 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS raw_rows, (SELECT count(*) FROM silver_products) AS silver_rows, CAST(0 AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM silver_products) - CAST(0 AS BIGINT) AS dropped_superseded
UNION ALL
SELECT 'crm_sales_details' AS table_name, (SELECT count(*) FROM crm_sales_details) AS raw_rows, (SELECT count(*) FROM silver_sales) AS silver_rows, CAST(0 AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM silver_sales) - CAST(0 AS BIGINT) AS dropped_superseded
UNION ALL
SELECT 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS raw_rows, (SELECT count(*) FROM silver_demographics) AS silver_rows, CAST(0 AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM erp_cust_az12) - (SELECT count(*) FROM silver_demographics) - CAST(0 AS BIGINT) AS dropped_superseded
UNION ALL
SELECT 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS raw_rows, (SELECT count(*) FROM silver_locations) AS silver_rows, CAST(0 AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM erp_loc_a101) - (SELECT count(*) FROM silver_locations) - CAST(0 AS BIGINT) AS dropped_superseded
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS raw_rows, (SELECT count(*) FROM silver_categories) AS silver_rows, CAST(0 AS BIGINT) AS dropped_null_key, (SELECT count(*) FROM erp_px_cat_g1v2) - (SELECT count(*) FROM silver_categories) - CAST(0 AS BIGINT) AS dropped_superseded
