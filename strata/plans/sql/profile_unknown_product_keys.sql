SELECT DISTINCT sls_prd_key FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL AND sls_prd_key NOT IN (SELECT substr(prd_key, 7) FROM crm_prd_info)
