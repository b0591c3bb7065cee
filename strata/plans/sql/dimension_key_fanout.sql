SELECT 'dim_customer' AS dimension, CAST(d.crm_key_1 AS VARCHAR) AS join_key, d.n AS dim_rows,
       coalesce(s.lines, 0) AS silver_lines, coalesce(s.lines, 0) * (d.n - 1) AS extra_lines,
       CAST(coalesce(s.rev, 0) * (d.n - 1) AS BIGINT) AS extra_revenue
FROM (SELECT crm_key_1, count(*) AS n FROM dim_customer WHERE crm_key_1 IS NOT NULL GROUP BY crm_key_1 HAVING count(*) > 1) d
LEFT JOIN (SELECT sls_cust_id, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS rev FROM silver_sales GROUP BY sls_cust_id) s
  ON s.sls_cust_id = d.crm_key_1
UNION ALL
SELECT 'dim_product', d.crm_key_3, d.n, coalesce(s.lines, 0), coalesce(s.lines, 0) * (d.n - 1),
       CAST(coalesce(s.rev, 0) * (d.n - 1) AS BIGINT)
FROM (SELECT crm_key_3, count(*) AS n FROM dim_product WHERE crm_key_3 IS NOT NULL GROUP BY crm_key_3 HAVING count(*) > 1) d
LEFT JOIN (SELECT sls_prd_key, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS rev FROM silver_sales GROUP BY sls_prd_key) s
  ON s.sls_prd_key = d.crm_key_3
