SELECT "check", relation, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (
  SELECT 'check_customer_keys' AS "check", 'crm_cust_info' AS relation, 'error' AS severity,
         (SELECT count(*) FROM (SELECT cst_id FROM silver_customers WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1))
         + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM silver_customers WHERE cst_id IS NULL) AS failures
  UNION ALL
  SELECT 'check_customer_codes', 'crm_cust_info', 'error',
         (SELECT count(DISTINCT cst_marital_status) FROM silver_customers WHERE cst_marital_status NOT IN ('Single', 'Married'))
         + (SELECT count(DISTINCT cst_gndr) FROM silver_customers WHERE cst_gndr NOT IN ('Male', 'Female'))
  UNION ALL
  SELECT 'check_product_line_values', 'crm_prd_info', 'error',
         (SELECT count(DISTINCT prd_line) FROM silver_products WHERE prd_line NOT IN ('Mountain', 'Road', 'Other sales', 'Touring'))
  UNION ALL
  SELECT 'check_sales_references', 'crm_sales_details', 'error',
         (SELECT count(DISTINCT sls_prd_key) FROM silver_sales WHERE sls_prd_key NOT IN (SELECT prd_clean_key FROM silver_products WHERE prd_clean_key IS NOT NULL))
         + (SELECT count(DISTINCT sls_cust_id) FROM silver_sales WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers))
  UNION ALL
  SELECT 'check_demographics', 'erp_cust_az12', 'error',
         (SELECT count(DISTINCT gen) FROM silver_demographics WHERE gen NOT IN ('Male', 'Female'))
         + (SELECT count(DISTINCT cid_clean) FROM silver_demographics WHERE cid_clean NOT IN (SELECT cst_id FROM silver_customers))
  UNION ALL
  SELECT 'check_location_references', 'erp_loc_a101', 'error',
         (SELECT count(DISTINCT cid_clean) FROM silver_locations WHERE cid_clean NOT IN (SELECT cst_id FROM silver_customers))
  UNION ALL
  SELECT 'check_maintenance_values', 'erp_px_cat_g1v2', 'error',
         (SELECT count(DISTINCT maintenance) FROM silver_categories WHERE maintenance NOT IN ('Yes', 'No'))
  UNION ALL
  SELECT 'check_dim_customer_keys', 'dim_customer', 'error',
         (SELECT (count(*) > count(surrogate_key))::INT + (count(*) > count(crm_key_1))::INT + (count(*) > count(crm_key_2))::INT
               + (count(*) > count(erp_key_1))::INT + (count(*) > count(erp_key_2))::INT FROM dim_customer)
         + (SELECT count(*) FROM (SELECT surrogate_key FROM dim_customer GROUP BY surrogate_key HAVING count(*) > 1))
         + (SELECT count(*) FROM (SELECT crm_key_2 FROM dim_customer WHERE crm_key_2 IS NOT NULL GROUP BY crm_key_2 HAVING count(*) > 1))
  UNION ALL
  SELECT 'check_dim_product_keys', 'dim_product', 'error',
         (SELECT count(*) FROM (SELECT surrogate_key FROM dim_product GROUP BY surrogate_key HAVING count(*) > 1))
  UNION ALL
  SELECT 'check_fact_keys', 'fact_sales', 'error',
         (SELECT (count(*) > count(customer_key))::INT + (count(*) > count(product_key))::INT FROM fact_sales)
  UNION ALL
  SELECT 'check_single_open_version', 'crm_prd_info', 'error',
         (SELECT count(*) FROM (SELECT prd_key FROM silver_products WHERE prd_end_dt IS NULL GROUP BY prd_key HAVING count(*) > 1))
  UNION ALL
  SELECT 'check_nonnegative_cost', 'crm_prd_info', 'error', (SELECT count(*) FROM silver_products WHERE prd_cost < 0)
  UNION ALL
  SELECT 'check_product_date_order', 'crm_prd_info', 'error', (SELECT count(*) FROM silver_products WHERE prd_end_dt < prd_start_dt)
  UNION ALL
  SELECT 'check_duplicate_order_lines', 'crm_sales_details', 'error',
         (SELECT count(*) FROM silver_sales WHERE sls_ord_num IN (
            SELECT sls_ord_num FROM silver_sales GROUP BY sls_ord_num, sls_cust_id, sls_prd_key HAVING count(*) > 1))
  UNION ALL
  SELECT 'check_nonnegative_measures', 'crm_sales_details', 'error',
         (SELECT count(*) FROM silver_sales WHERE sls_sales < 0 OR sls_quantity < 0 OR sls_price < 0)
  UNION ALL
  SELECT 'check_country_names', 'erp_loc_a101', 'error',
         (SELECT count(DISTINCT cntry) FROM silver_locations WHERE upper(cntry) IN ('UNITED STATES OF AMERICA', 'USA', 'US', 'DEUTSCHLAND', 'DE'))
  UNION ALL
  SELECT 'check_category_id_pattern', 'erp_px_cat_g1v2', 'error',
         (SELECT count(*) FROM silver_categories WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[A-Z]{2}_[A-Z]{2}'))
  UNION ALL
  SELECT 'check_category_coverage', 'erp_px_cat_g1v2', 'warn',
         (SELECT CASE WHEN avg(CASE WHEN g.id IS NULL THEN 1.0 ELSE 0.0 END) > 0.10 THEN 1 ELSE 0 END
          FROM silver_products p LEFT JOIN (SELECT DISTINCT id FROM silver_categories WHERE id IS NOT NULL) g ON g.id = p.prd_cat))
