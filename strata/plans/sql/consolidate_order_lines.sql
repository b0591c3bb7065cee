SELECT sls_ord_num, sls_cust_id, sls_prd_key,
       max(sls_order_dt) AS sls_order_dt, max(sls_ship_dt) AS sls_ship_dt, max(sls_due_dt) AS sls_due_dt,
       CAST(sum(sls_sales) AS BIGINT) AS sls_sales, CAST(sum(sls_quantity) AS BIGINT) AS sls_quantity,
       CASE WHEN count(DISTINCT sls_price) = 1 THEN any_value(sls_price) END AS sls_price,
       count(*) AS lines
FROM silver_sales
GROUP BY ALL
