SELECT sls_order_dt AS order_date, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units
FROM silver_sales GROUP BY sls_order_dt
