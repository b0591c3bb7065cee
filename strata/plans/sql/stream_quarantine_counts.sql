tagged AS (
  SELECT sls_order_dt IS NULL AS bad_order_date,
         sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM silver_customers) AS unknown_customer,
         sls_prd_key IS NULL OR sls_prd_key NOT IN (SELECT prd_clean_key FROM silver_products WHERE prd_clean_key IS NOT NULL) AS unknown_product,
         sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL AS missing_measure,
         coalesce(CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT), false) AS inconsistent_total
  FROM silver_sales)
SELECT 'bad_order_date' AS reason, count(*) FILTER (WHERE bad_order_date) AS n FROM tagged
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE unknown_customer) FROM tagged
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE unknown_product) FROM tagged
UNION ALL SELECT 'missing_measure', count(*) FILTER (WHERE missing_measure) FROM tagged
UNION ALL SELECT 'inconsistent_total', count(*) FILTER (WHERE inconsistent_total) FROM tagged
