SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b,
       count(DISTINCT a.sls_ord_num) AS orders_both,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(DISTINCT a.sls_ord_num) * (SELECT count(DISTINCT sls_ord_num) FROM silver_sales)
         / (CAST(any_value(pa.n) AS DOUBLE) * any_value(pb.n)) AS lift
FROM silver_sales a
JOIN silver_sales b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
JOIN (SELECT sls_prd_key, count(DISTINCT sls_ord_num) AS n FROM silver_sales GROUP BY 1) pa ON pa.sls_prd_key = a.sls_prd_key
JOIN (SELECT sls_prd_key, count(DISTINCT sls_ord_num) AS n FROM silver_sales GROUP BY 1) pb ON pb.sls_prd_key = b.sls_prd_key
GROUP BY 1, 2
