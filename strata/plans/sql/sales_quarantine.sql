SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       nullif(concat_ws(',',
         CASE WHEN sls_order_dt IS NULL THEN 'bad_order_date' END,
         CASE WHEN sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM silver_customers WHERE cst_id IS NOT NULL) THEN 'unknown_customer' END,
         CASE WHEN sls_prd_key IS NULL OR sls_prd_key NOT IN (SELECT prd_clean_key FROM silver_products WHERE prd_clean_key IS NOT NULL) THEN 'unknown_product' END,
         CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL THEN 'missing_measure' END,
         CASE WHEN CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT) THEN 'inconsistent_total' END), '') AS reasons
FROM silver_sales
