SELECT sls_sales, sls_quantity, sls_price FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR abs(CAST(sls_sales AS BIGINT)) <> abs(CAST(sls_quantity AS BIGINT)) * abs(CAST(sls_price AS BIGINT))
